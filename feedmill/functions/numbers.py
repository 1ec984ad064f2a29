"""Numeric expressions that avoid the precision loss and undefined results of built-in operators."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two SQL lambdas that parse a number into its sign, decimal point position and significant digits.
_SPLIT_LAMBDA = r"""written -> named_struct(
    'negative', startswith(written, '-'),
    'figures', trim(LEADING '0' FROM replace(regexp_extract(written, '[.0-9]+', 0), '.')),
    'decimals', length(regexp_extract(written, r'\.([0-9]+)')),
    'exponent', coalesce(try_cast(regexp_extract(written, '[eE](.+)') AS DECIMAL(37, 0)), 0))"""
_NORMALISE_LAMBDA = """parts -> named_struct(
    'sign', CASE WHEN parts.figures = '' THEN 0 WHEN parts.negative THEN -1 ELSE 1 END,
    'point', if(parts.figures = '', 0, parts.exponent + (length(parts.figures) - parts.decimals)),
    'digits', trim(TRAILING '0' FROM parts.figures))"""


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer and round down, without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer and round up."""
    return floor_div(dividend - 1, divisor) + 1


def percent(part: Column, total: Column, if_empty: float = 0.0) -> Column:
    """Return `part` as a percentage of `total`; `if_empty` if `total` is 0 or either is null."""
    return F.coalesce(F.try_divide(part * 100.0, total), F.lit(if_empty))


def positive_or_default(setting: Column, default: Column | int) -> Column:
    """Return `setting` as a bigint, or `default` if it is null or not positive."""
    return F.when(setting > 0, setting).otherwise(default).cast("bigint")


def bit_length(count: Column) -> Column:
    """Return the bit length of a count: 0 for 0 or less, 1 for 1, 2 for 2-3, 3 for 4-7, etc."""
    return F.when(count > 0, F.length(F.bin(count))).when(count <= 0, 0)


def parse_exact_number(text: Column) -> Column:
    """Parse an arbitrary-precision number into the canonical form `sign * 0.digits * 10^point`."""
    return _apply_sql_lambdas(text, _SPLIT_LAMBDA, _NORMALISE_LAMBDA)


def compare_exactly(text: Column, other: Decimal) -> Column:
    """Return -1, 0 or 1 if the number in `text` is less than, equal to or greater than `other`."""
    sign = int(other.compare(0))
    digits = "".join(map(str, other.as_tuple().digits)).strip("0")
    point = f"cast({other.adjusted() + 1 if sign else 0} AS DECIMAL(38, 0))"
    other_sql = f"named_struct('sign', {sign}, 'point', {point}, 'digits', '{digits}')"
    comparator = f"own -> (int(own > {other_sql}) - int(own < {other_sql})) * if(own.sign = {sign}, {sign}, 1)"
    return _apply_sql_lambdas(parse_exact_number(text), comparator)


def _apply_sql_lambdas(value: Column, *sql_lambdas: str) -> Column:
    """Apply SQL lambdas to `value` in order. They are much faster to build than Python lambdas."""
    values = F.array(value)
    for sql_lambda in sql_lambdas:
        values = F.call_function("transform", values, F.expr(sql_lambda))
    return values[0]

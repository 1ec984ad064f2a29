"""Shared test helpers."""

import inspect
import math
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.models import ANY, aes


def run_job(job, spark: SparkSession, data_dir, **options) -> DataFrame:
    """Run a job, passing any test encryption keys that its signature accepts."""
    keys = {"key": aes.KEY, "new_key": aes.NEW_KEY}
    key_args = {
        name: key
        for name, key in keys.items()
        if name in inspect.signature(job).parameters
    }
    return job(spark, str(data_dir), **(key_args | options))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def evaluate(
    spark: SparkSession,
    expression: Callable[..., Column],
    inputs: Iterable,
    schema: str = "x string",
) -> list:
    """Evaluate a column expression for each input. Pass multi-column inputs as tuples."""
    df = table(
        spark, [item if isinstance(item, tuple) else (item,) for item in inputs], schema
    )
    return [
        value
        for (value,) in collect_rows(df.select(expression(*map(F.col, df.columns))))
    ]


def assert_cases(
    spark: SparkSession,
    expression: Callable[..., Column],
    cases: dict,
    schema: str = "x string",
) -> None:
    """Assert that an expression maps each key of `cases` to its value."""
    assert dict(zip(cases, evaluate(spark, expression, cases, schema))) == cases


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def copy_tables(
    source, target: Path, **transforms: Callable[[pa.Table], pa.Table]
) -> Path:
    """Copy the Parquet tables in `source` to `target`, applying transforms by table name."""
    target.mkdir(exist_ok=True)
    for path in Path(source).glob("*.parquet"):
        rows = pq.read_table(path)
        pq.write_table(
            transforms[path.stem](rows) if path.stem in transforms else rows,
            target / path.name,
        )
    return target


def replace_columns(rows: pa.Table, **columns: Iterable) -> pa.Table:
    """Return the table with the values of the given columns replaced."""
    for name, values in columns.items():
        field = rows.schema.field(name)
        rows = rows.set_column(
            rows.schema.get_field_index(name), field, pa.array(values, field.type)
        )
    return rows


def run_sql(query: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(query))


def assert_same_rows(found: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, pairing them by the shortest unique column prefix."""
    found, expected = list(found), list(expected)
    assert len(found) == len(expected)
    num_key_cols = 1
    while (
        expected
        and num_key_cols < len(expected[0])
        and len({_key(r, num_key_cols) for r in expected}) < len(expected)
    ):
        num_key_cols += 1
    pairs = zip(
        *(
            sorted(rows, key=lambda row: _key(row, num_key_cols))
            for rows in (found, expected)
        )
    )
    mismatches = [
        (a, b)
        for a, b in pairs
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ:\n found {mismatches[0][0]}\nwanted {mismatches[0][1]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: object):
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _key(row: tuple, num_key_cols: int) -> tuple[str, ...]:
    return tuple(
        str(value.timestamp() if hasattr(value, "timestamp") else value)
        for value in row[:num_key_cols]
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    return found is not None if expected is ANY else expected == found

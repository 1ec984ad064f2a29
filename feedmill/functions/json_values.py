"""Column expressions for schemaless JSON.

Each document is parsed once into a VARIANT, which is used for all type checks and value lookups.
Two properties of VARIANTs drive the design of this module:

* Extracting an object or array rebuilds it, which costs half as much as parsing it. `Json`
  therefore reads each value directly from the root, and only as the requested type.
* VARIANTs sort object members and normalise numbers, but ids, offsets and encrypted fields must
  keep their original representation: the source API treats `1.50` and `1.5` as different. `Json`
  therefore also keeps the source text and reads only those values from it. Full records are never
  serialized from a VARIANT: they are extracted from the source text, and updates are spliced in.

`json_text` provides the fallback for valid documents that exceed the limits of Spark's parser.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import json_text, paths
from feedmill.functions.arrays import as_struct, bind_once, constant
from feedmill.functions.json_text import (
    UNLIMITED_LENGTH_OPTIONS,
    COLLAPSE_SENTINEL,
    SENTINEL,
    STRING_TAIL_PATTERN,
    fixed,
)
from feedmill.functions.numbers import parse_exact_number
from feedmill.functions.text import to_integer, to_number

_WHITESPACE = " \t\r\n"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|"{STRING_TAIL_PATTERN})*+)([-+.0-9eE]++)'
_NEXT_SHORT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"{STRING_TAIL_PATTERN}|-?[0-9]{{19}}[-+.0-9eE]*+)*+)'
    r"-?[0-9]++(?:([.eE])[-+]?([0-9])[-+0-9eE]*+)?"
)
_TOKEN_PATTERN = rf'"{STRING_TAIL_PATTERN}|[-0-9][-+.0-9eE]*+|[^"0-9-]++'

# Matches one value in valid JSON. Java regexes cannot recurse, so the nesting depth is capped.
_MAX_REGEX_DEPTH = 48
_OPENING = rf'[\[{{](?:[^"\[\]{{}}]++|"{STRING_TAIL_PATTERN}|'
_CLOSING = r")*+[\]}]"
_VALUE_PATTERN = rf'(?:"{STRING_TAIL_PATTERN}|[-+.\w]++|{_OPENING * _MAX_REGEX_DEPTH}(?!){_CLOSING * _MAX_REGEX_DEPTH})'

# Splits an object into alternating key (through the colon) and value segments, then the remainder.
# In both patterns, a value that exceeds the depth limit consumes the rest of the text.
_OBJECT_SEGMENTS_PATTERN = (
    rf'(?s)(?<=:)(?:\s*+{_VALUE_PATTERN}|.++)|[^"]*+"{STRING_TAIL_PATTERN}\s*+:|.++'
)
_ARRAY_ELEMENTS_PATTERN = rf"(?s)(?:\A\s*+\[|\G\s*+,)\s*+({_VALUE_PATTERN}|[\[{{].++)"

# Apply one path step, either to a VARIANT or to JSON text in which the path is known to exist.
_VARIANT_STEP_LAMBDA = """(node, step) -> coalesce(
    try_element_at(try_cast(node AS MAP<STRING, VARIANT>), step.name),
    get(try_cast(node AS ARRAY<VARIANT>), step.index),
    if(step.name IS NULL AND try_cast(node AS ARRAY<BOOLEAN>) IS NULL, node, NULL))"""
_TEXT_STEP_LAMBDA = f"""(node, step) -> coalesce(
    if(startswith(node, '['),
        get(from_json(node, 'ARRAY<STRING>', {UNLIMITED_LENGTH_OPTIONS}), step.index), NULL),
    if(step.name IS NULL, node, from_json(node, 'MAP<STRING, STRING>', {UNLIMITED_LENGTH_OPTIONS})[step.name]))"""

# Numbers are encoded as sentinel-prefixed strings during path traversal and unquoted afterwards.
# Spark's JSON writer also escapes surrogate pairs. To decode those, the final step escapes
# everything else and parses the result as a JSON string.
_UNESCAPE_SQL = rf"""from_json('["' || regexp_replace(
    regexp_replace(node, '"{SENTINEL}([-+.0-9eE]+)"|{json_text.NAME_SENTINEL_PATTERN}', '$1'),
    r'(\\)\\|\\(?!uD[89A-F])|"', r'\\$0$1') || '"]', 'ARRAY<STRING>', {UNLIMITED_LENGTH_OPTIONS})[0]"""
_RESTORE_TEXT_LAMBDA = f"""node -> if(startswith(node, '{SENTINEL}'), substr(node, {len(SENTINEL) + 1}),
    {json_text.expand_collapsed_sql(_UNESCAPE_SQL)})"""

# Like `_RESTORE_TEXT_LAMBDA`, but returns a VARIANT with its numbers still encoded. A value that a
# VARIANT cannot represent is collapsed into a single string.
_TO_VERBATIM_LAMBDA = f"""node -> if(contains(node, '{SENTINEL}:') OR contains(node, '{COLLAPSE_SENTINEL}'),
    cast({json_text.collapse_part_sql(json_text.expand_collapsed_sql(_UNESCAPE_SQL))} AS VARIANT),
    try_parse_json(if(startswith(node, '#'), '"' || node || '"', node)))"""

_PARSE_MEMBERS_LAMBDA = (
    f"node -> from_json(node, 'MAP<STRING, STRING>', {UNLIMITED_LENGTH_OPTIONS})"
)

# Maps the three-letter prefix of a scalar VARIANT type to its JSON type.
_SCALAR_KINDS_SQL = """map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'BOO', 'boolean', 'VOI', 'null')"""


def parse(text: Column) -> Column:
    """Parse `text` for use with `Json.parsed`; null unless the entire text is one JSON value.

    Spark's parser stops after the first value and ignores the rest. Wrapping the text in an array,
    followed by a sentinel element, detects any trailing content.
    """
    wrapped = json_text.parsed(F.concat(F.lit("["), text, F.lit(f',"{SENTINEL}"]')))
    return _null_unless(
        wrapped, f"pair -> try_variant_get(pair, '$[1]', 'string') = '{SENTINEL}'"
    )


@dataclass(frozen=True, eq=False)
class Json:
    """The JSON value at `path` in the VARIANT `root`, with the optional original text in `source`.

    Typed accessors return null on a type mismatch instead of coercing the value.
    """

    root: Column
    source: Column | None = None
    path: paths.Path = ()
    _start: str = "$"
    _taken: tuple[Column, Column] | None = None
    _walkable: Column | None = None
    _below: dict[str, "Json"] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def parsed(cls, document: Column, source: Column) -> "Json":
        """Create a `Json` from `document`, the result of `parse(source)`."""
        return cls(document, source, (), "$[0]")

    def __getitem__(self, dotted_path: str) -> "Json":
        if dotted_path not in self._below:
            self._below[dotted_path] = self.at(paths.parse_dotted_path(dotted_path))
        return self._below[dotted_path]

    def at(self, path: paths.Path) -> "Json":
        """Return the value at `path`, relative to this value."""
        return replace(self, path=paths.join(self.path, path), _taken=None)

    def project(
        self, path_conditions: Mapping[str, Column]
    ) -> tuple[Callable[[DataFrame], DataFrame], "Json"]:
        """Return a transform that precomputes the given paths, and a `Json` that reads them.

        The transform adds value and type columns for each dotted path, populated only in rows where
        its condition is true. The returned `Json` reuses these columns on every access. Its paths
        also share one `json_text.make_parseable` column, which keeps the query plan small.
        """
        document = replace(self, _walkable=F.col("_walkable"))
        type_cols = {}
        value_cols = {"_walkable": json_text.make_parseable(self.source)}
        for i, (path, condition) in enumerate(path_conditions.items()):
            value_name, type_name = f"_value{i}", f"_type{i}"
            value_cols[value_name], type_cols[type_name] = F.when(
                condition, self[path].value
            ), _variant_type_prefix(value_name)
            document._below[path] = replace(
                document[path], _taken=(F.col(value_name), F.col(type_name))
            )
        return lambda df: df.withColumns(value_cols).withColumns(type_cols), document

    @cached_property
    def value(self) -> Column:
        """The value as a VARIANT, or SQL null if it is missing."""
        if self._taken:
            return self._taken[0]
        return (
            self.root
            if paths.is_root(self.path) and self._start == "$"
            else self._read("variant")
        )

    @cached_property
    def exists(self) -> Column:
        """Whether the value is present. A JSON null counts as present."""
        return F.isnotnull(self.root if paths.is_root(self.path) else self.value)

    @cached_property
    def has_value(self) -> Column:
        """Whether the value is neither missing nor null."""
        return ~F.is_variant_null(F.coalesce(self.value, fixed("parse_json('null')")))

    @cached_property
    def is_object(self) -> Column:
        """Whether the value is an object; never null."""
        return F.isnotnull(self._read("struct<>"))

    @cached_property
    def length(self) -> Column:
        """The array length, computed without extracting the elements."""
        # Casting to a scalar type would incur an exception for every element of a different type.
        return F.array_size(self._read("array<array<struct<>>>"))

    @cached_property
    def kind(self) -> Column:
        """`object`, `array`, `string`, `number`, `boolean` or `null`; SQL null if missing."""
        scalar_kind = F.try_element_at(fixed(_SCALAR_KINDS_SQL), self._type)
        return (
            F.when(self.is_object, "object")
            .when(F.isnotnull(self.length), "array")
            .otherwise(scalar_kind)
        )

    @cached_property
    def members(self) -> Column:
        """The object's members as a map of VARIANTs."""
        return self._read("map<string, variant>")

    @cached_property
    def names(self) -> Column:
        """The object's keys, listed without extracting the values."""
        return F.map_keys(self._read("map<string, struct<>>"))

    @cached_property
    def element_names(self) -> Column:
        """The keys of all objects in the array, flattened into one array."""
        objects = F.array_compact(self._read("array<map<string, struct<>>>"))
        return F.flatten(F.transform(objects, lambda members: F.map_keys(members)))

    @cached_property
    def elements(self) -> Column:
        """The array's elements as an array of VARIANTs."""
        return self._read("array<variant>")

    @cached_property
    def string(self) -> Column:
        """The content of a JSON string."""
        return self._only("STRING", "string")

    @cached_property
    def boolean(self) -> Column:
        """The value of a JSON boolean. Quoted `true` and `false` are not accepted."""
        return self._only("BOOLEAN", "boolean")

    @cached_property
    def number(self) -> Column:
        """Any JSON number as a double."""
        return self._only("BIGINT|DECIMAL|DOUBLE", "double")

    @cached_property
    def integer(self) -> Column:
        """The value of an integer literal that fits in 64 bits."""
        return self._only("BIGINT", "bigint")

    @cached_property
    def whole_part(self) -> Column:
        """Any JSON number truncated toward zero, if the result fits in 64 bits."""
        return self._only("BIGINT|DECIMAL|DOUBLE", "bigint")

    @cached_property
    def loose_number(self) -> Column:
        """A number, or a string containing a plain decimal, as a double."""
        return F.coalesce(self.number, to_number(self.string))

    @cached_property
    def loose_integer(self) -> Column:
        """A number truncated toward zero, or a string containing an integer, as a bigint."""
        return F.coalesce(self.whole_part, to_integer(self.string))

    @cached_property
    def needs_source(self) -> Column:
        """Whether serialization may alter the source text (decimals, doubles, objects, arrays)."""
        return self._is("DECIMAL|DOUBLE|OBJECT|ARRAY")

    @cached_property
    def text(self) -> Column:
        """A string's content, otherwise compact JSON with the original number format and key order.

        Missing values and JSON nulls return null.
        """
        serialized = F.try_variant_get(self.value, constant("$"), "string")
        if self.source is None:
            return serialized
        return F.coalesce(
            F.when(self.needs_source, self._from_source(_RESTORE_TEXT_LAMBDA)),
            serialized,
        )

    @cached_property
    def member_sources(self) -> Column:
        """A map from key to encoded source text for `member_text`, built in a single pass."""
        return self._from_source(_PARSE_MEMBERS_LAMBDA)

    @cached_property
    def element_sources(self) -> Column:
        """The raw source text of each array element. A non-array value yields a single element."""

        def apply_step(node: Column, step: Column) -> Column:
            element = F.get(_split_array(node), step["index"])
            member = bind_once(
                _split_object(node),
                lambda segments: _find_member(segments, step["name"]),
            )
            return (
                F.when(_is_array(node), element)
                .when(F.isnull(step["name"]), node)
                .otherwise(member)
            )

        def split_elements(node: Column) -> Column:
            singleton = F.when(F.isnotnull(node), F.array(_strip_whitespace(node)))
            return F.when(_is_array(node), _split_array(node)).otherwise(singleton)

        def extract_elements(text: Column) -> Column:
            return F.aggregate(
                paths.as_column(self.path)["steps"], text, apply_step, split_elements
            )

        elements = _split_with_depth_fallback(
            self.source, extract_elements, "array<string>"
        )
        return F.call_function(
            "transform", elements, fixed(json_text.EXPAND_COLLAPSED_LAMBDA)
        )

    @cached_property
    def verbatim(self) -> Column:
        """The value as a VARIANT with encoded numbers; apply `restore_numbers` to its JSON."""
        return F.coalesce(
            F.when(self.needs_source, self._from_source(_TO_VERBATIM_LAMBDA)),
            self.value,
        )

    @cached_property
    def unfolded(self) -> Column:
        """The value as a VARIANT, parsed on demand if it was collapsed due to its nesting depth."""
        expanded = json_text.parsed(
            json_text.unfolded(F.format_string('"%s"', self.string))
        )
        return F.when(self.string.startswith(COLLAPSE_SENTINEL), expanded).otherwise(
            self.value
        )

    @cached_property
    def _type(self) -> Column:
        return self._taken[1] if self._taken else _variant_type_prefix(self.value)

    def _is(self, variant_types: str) -> Column:
        return self._type.isin(
            [constant(name[:3]) for name in variant_types.split("|")]
        )

    def _only(self, variant_types: str, spark_type: str) -> Column:
        return F.when(self._is(variant_types), self._read(spark_type))

    def _read(self, spark_type: str) -> Column:
        return F.try_variant_get(*self._location, spark_type)

    @cached_property
    def _location(self) -> tuple[Column, Column]:
        """The VARIANT and JSON path to read. Steps Spark paths cannot express are applied first."""
        if self._taken:
            return self.value, constant("$")
        node, json_path = self.root, self._start
        if not isinstance(self.path, tuple):
            path = paths.as_column(self.path)
            direct_path = path["direct"]
            start_node = F.try_variant_get(node, json_path, "variant")
            resolved_node = F.call_function(
                "aggregate", path["steps"], start_node, fixed(_VARIANT_STEP_LAMBDA)
            )
            node = F.when(F.isnull(direct_path), resolved_node).otherwise(node)
            return node, F.coalesce(
                F.concat(constant(json_path), direct_path), constant("$")
            )
        for step in self.path:
            if step.direct is None:
                node = _apply_step(Json(node, None, (), json_path), step)
                json_path = "$"
            else:
                json_path += step.direct
        return node, constant(json_path)

    def _from_source(self, finish_lambda: str) -> Column:
        source = (
            json_text.make_parseable(self.source)
            if self._walkable is None
            else self._walkable
        )
        encoded = _mark_numbers(_strip_whitespace(source))
        steps = paths.as_column(self.path)["steps"]
        return F.call_function(
            "aggregate", steps, encoded, fixed(_TEXT_STEP_LAMBDA), fixed(finish_lambda)
        )


def member_text(member: Json, source: Column) -> Column:
    """Return `Json.text` for one of an object's `members`, given its `member_sources` entry."""
    original_text = F.call_function(
        "transform", F.array(source), fixed(_RESTORE_TEXT_LAMBDA)
    )[0]
    is_container = member.is_object | F.isnotnull(member.length)
    return F.coalesce(
        F.when(is_container | member.needs_source, original_text), member.text
    )


def minify(text: Column) -> Column:
    """Remove whitespace and redundant escapes from valid non-string JSON, as `Json.text` does."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return Json(constant(None), wrapped, (paths.PathStep(None, 0),))._from_source(
        _RESTORE_TEXT_LAMBDA
    )


def skeleton(text: Column) -> Column:
    """Empty the string values in valid JSON and shorten its numbers, preserving their types."""
    with_empty_strings = F.regexp_replace(
        text, rf'("{STRING_TAIL_PATTERN}\s*+:)|("){STRING_TAIL_PATTERN}', "$1$2$2"
    )
    return F.regexp_replace(with_empty_strings, _NEXT_SHORT_NUMBER_PATTERN, r"$1\0$2$3")


def depth(text: Column) -> Column:
    """Return the maximum nesting depth of valid JSON."""
    brackets = F.regexp_replace(text, rf'"{STRING_TAIL_PATTERN}|[^"\[\]{{}}]++', "")

    def update_depth(acc: Column, bracket: Column) -> Column:
        current_depth = acc["open"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return as_struct(
            {"open": current_depth, "most": F.greatest(current_depth, acc["most"])}
        )

    initial = as_struct({"open": F.lit(0), "most": F.lit(0)})
    return F.aggregate(F.split(brackets, ""), initial, update_depth)["most"]


def restore_numbers(text: Column) -> Column:
    """Restore the original number literals in JSON serialized from `Json.verbatim` values."""
    return F.regexp_replace(
        json_text.unfolded(text), rf'(\\?"){SENTINEL}([-+.0-9eE]+)\1|{SENTINEL}', "$2"
    )


def canonical(text: Column) -> Column:
    """Canonicalize valid JSON so that equal values match regardless of formatting or notation."""

    def format_number(number: Column) -> Column:
        """Format as a plain decimal if a VARIANT can store it exactly, otherwise as a string."""
        digits = number["digits"]
        sign = F.when(number["sign"] < 0, "-").otherwise("")
        point = number["point"].try_cast("int")
        length = F.length(digits)
        padded = F.concat(
            F.repeat(F.lit("0"), 1 - point),
            digits,
            F.repeat(F.lit("0"), point - length),
        )
        dot = F.when(point < length, ".").otherwise("")
        plain_decimal = F.overlay(padded, dot, F.greatest(point, F.lit(1)) + 1, 0)
        fits_decimal = (length <= 38) & point.between(length - 38, 38)
        encoded = F.concat(
            F.lit(f'"{SENTINEL}'), sign, digits, F.lit("e"), number["point"], F.lit('"')
        )
        return F.when(fits_decimal, F.concat(sign, plain_decimal)).otherwise(encoded)

    def normalise_token(token: Column) -> Column:
        is_long_or_scientific = token.rlike(r"\A[-0-9](?:.{38}|.*[eE])")
        return F.when(
            is_long_or_scientific, bind_once(parse_exact_number(token), format_number)
        ).otherwise(token)

    may_need_normalising = text.rlike(r"[0-9][eE]|[-.0-9]{39}")
    normalised = F.when(
        may_need_normalising, _map_tokens(text, normalise_token)
    ).otherwise(text)
    return F.to_json(json_text.parsed(normalised))


def replace_member(text: Column, key_path: Column, replacement: Column) -> Column:
    """Replace the existing member at `key_path` in an object's text with the JSON `replacement`.

    The rest of the text is preserved exactly. If a key is duplicated, every occurrence is replaced
    so that no old value remains.
    """

    def build_frame(name: Column, node: Column) -> Column:
        return as_struct({"name": name, "pieces": _split_object(node)})

    def rebuild_parent(child: Column, parent: Column) -> Column:
        def replace_segment(segment: Column, index: Column) -> Column:
            padded = F.concat(
                F.regexp_extract(segment, r"\A\s*", 0), _strip_whitespace(child)
            )
            return F.when(
                _is_value_of(parent["pieces"], index, parent["name"]), padded
            ).otherwise(segment)

        return F.array_join(F.transform(parent["pieces"], replace_segment), "")

    def apply_replacement(document: Column) -> Column:
        def push_frame(stack: Column, name: Column) -> Column:
            parent = F.try_element_at(stack, F.lit(-1))
            child = _find_member(parent["pieces"], parent["name"])
            return F.array_append(
                stack, build_frame(name, F.nvl2(parent, child, document))
            )

        empty_stack = F.array().cast(
            "array<struct<name: string, pieces: array<string>>>"
        )
        return F.aggregate(
            F.reverse(F.aggregate(key_path, empty_stack, push_frame)),
            replacement,
            rebuild_parent,
        )

    return json_text.unfolded(
        _split_with_depth_fallback(text, apply_replacement, "string")
    )


def _variant_type_prefix(value: Column | str) -> Column:
    """Return the first three letters of a VARIANT's type name."""
    return F.substring(F.schema_of_variant(value), constant(1), constant(3))


def _strip_whitespace(text: Column) -> Column:
    return F.btrim(text, constant(_WHITESPACE))


def _is_array(text: Column) -> Column:
    # Trimming the right end too would make Spark index every character of the text.
    return F.ltrim(text, constant(_WHITESPACE)).startswith("[")


def _mark_numbers(text: Column) -> Column:
    return F.regexp_replace(
        text, constant(_NEXT_NUMBER_PATTERN), constant(f'$1"{SENTINEL}$2"')
    )


def _split_with_depth_fallback(
    text: Column, split_func: Callable[[Column], Column], result_type: str
) -> Column:
    """Apply `split_func`; if it returns null, retry with `text` collapsed to `_MAX_REGEX_DEPTH`."""

    def try_split(result: Column, is_retry: Column) -> Column:
        input_text = F.when(
            is_retry, json_text.collapse_nesting(text, _MAX_REGEX_DEPTH)
        ).otherwise(text)
        return F.coalesce(result, split_func(input_text))

    return F.aggregate(
        fixed("array(false, true)"), constant(None).cast(result_type), try_split
    )


def _split_array(array_text: Column) -> Column:
    """Split a JSON array into the text of its elements; null if any exceeds `_MAX_REGEX_DEPTH`."""
    elements = F.regexp_extract_all(
        F.concat(array_text, F.lit("#")), F.lit(_ARRAY_ELEMENTS_PATTERN), 1
    )
    return _null_unless(
        elements, "found -> endswith(try_element_at(found, -1), '#') IS NOT TRUE"
    )


def _split_object(object_text: Column) -> Column:
    """Split a JSON object into key and value segments; null if any exceeds `_MAX_REGEX_DEPTH`."""
    segments = F.regexp_extract_all(object_text, F.lit(_OBJECT_SEGMENTS_PATTERN), 0)
    return _null_unless(segments, "found -> size(found) % 2 = 1")


def _null_unless(value: Column, predicate_sql: str) -> Column:
    """Return `value` if it satisfies the SQL lambda `predicate_sql`, otherwise null."""
    return F.get(
        F.call_function("filter", F.array(value), fixed(predicate_sql)), constant(0)
    )


def _is_value_of(segments: Column, index: Column, name: Column) -> Column:
    key_segment = F.get(segments, index - 1)
    decoded_key = F.try_parse_json(F.regexp_extract(key_segment, '(?s)".*"', 0)).cast(
        "string"
    )
    raw_key = F.substring_index(F.substring_index(key_segment, '"', 2), '"', -1)
    return (index % 2 == 1) & (
        F.when(key_segment.contains("\\"), decoded_key).otherwise(raw_key) == name
    )


def _find_member(segments: Column, name: Column) -> Column:
    matches = F.filter(segments, lambda _, index: _is_value_of(segments, index, name))
    return F.try_element_at(matches, F.lit(-1))


def _apply_step(node: Json, step: paths.PathStep) -> Column:
    if step.name is None:
        fallback = F.when(F.isnull(node.length), node.value)
    else:
        fallback = F.try_element_at(node.members, F.lit(step.name))
    return (
        fallback
        if step.index is None
        else F.coalesce(F.get(node.elements, step.index), fallback)
    )


def _map_tokens(text: Column, func: Callable[[Column], Column]) -> Column:
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), func), ""
    )

"""Avro and Protobuf encoding of nested messages with built-in functions.

Spark's `to_avro` and `to_protobuf` require JARs that a default installation lacks, and neither
accepts schemaless JSON. At any depth, values that do not match their declared type are treated as
missing, and mismatched array elements are skipped.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from feedmill.functions.arrays import bind_once
from feedmill.functions.json_values import Json
from feedmill.functions.paths import PathStep

Encoder = Callable[[Column], Column]

_READERS = {
    "long": "integer",
    "double": "number",
    "string": "string",
    "boolean": "boolean",
}

# Protobuf type name and wire type for each field type.
_PROTOBUF_TYPES = {
    "long": ("int64", 0),
    "double": ("double", 1),
    "string": ("string", 2),
    "boolean": ("bool", 0),
}


@dataclass(frozen=True)
class Array:
    """An array type with element type `item`."""

    item: "FieldType"


@dataclass(frozen=True)
class Field:
    """A message field of type `long`, `double`, `string`, `boolean`, `Array` or a list of fields.

    `repeated` is shorthand for an `Array` of the type.
    """

    name: str
    type: "FieldType"
    repeated: bool = False

    @property
    def full_type(self) -> "FieldType":
        """The field type, wrapped in `Array` if `repeated` is set."""
        return Array(self.type) if self.repeated else self.type

    def within(self, parent: Json) -> Json:
        """Return this field's value from the parent object."""
        return parent.at((PathStep(self.name),))


FieldType = str | Array | Sequence[Field]


def field_type(spark_type: DataType) -> FieldType:
    """Convert a Spark type to a `FieldType`, so that schemas can be written as DDL."""
    if isinstance(spark_type, StructType):
        return [Field(field.name, field_type(field.dataType)) for field in spark_type]
    if isinstance(spark_type, ArrayType):
        return Array(field_type(spark_type.elementType))
    if spark_type.typeName() not in _READERS:
        raise ValueError(f"A message cannot hold the type {spark_type.simpleString()}.")
    return spark_type.typeName()


@dataclass(frozen=True)
class AvroMessage:
    """An Avro record with nullable fields (unions with null) and non-nullable array elements."""

    name: str
    fields: Sequence[Field]
    file_suffix = "avsc"

    def schema_text(self) -> str:
        """Return the Avro schema as JSON. Nested records are named after their paths."""
        return json.dumps(
            self._declared(self.fields, *_sanitize_identifiers([self.name])), indent=2
        )

    def encode(self, document: Json) -> Column:
        """Encode an object as Avro binary, without a container or schema ID."""
        return self._encoded(self.fields, document)

    def _declared(self, dtype: FieldType, path: str) -> object:
        if isinstance(dtype, str):
            return dtype
        if isinstance(dtype, Array):
            return {"type": "array", "items": self._declared(dtype.item, path)}
        fields = [
            {
                "name": name,
                "type": [
                    "null",
                    self._declared(field.full_type, f"{path}.{name}_record"),
                ],
                "default": None,
            }
            for name, field in zip(
                _sanitize_identifiers([f.name for f in dtype]), dtype
            )
        ]
        return {"type": "record", "name": path, "fields": fields}

    def _encoded(self, dtype: FieldType, value: Json) -> Column:
        """Encode a value as `dtype`, or return null on a type mismatch."""
        if isinstance(dtype, str):
            return _encode_json_scalar(dtype, value, _encode_zigzag)
        zero = F.lit(b"\x00")
        if isinstance(dtype, Array):
            items = F.transform(
                value.elements, lambda item: self._encoded(dtype.item, Json(item))
            )
            return bind_once(
                F.array_compact(items),
                lambda block: F.when(F.array_size(block) == 0, zero).otherwise(
                    F.concat(
                        _encode_zigzag(F.array_size(block)),
                        _concat_encoded(block),
                        zero,
                    )
                ),
            )
        fields = (
            self._encoded(field.full_type, field.within(value)) for field in dtype
        )
        unions = (
            F.coalesce(F.concat(F.lit(b"\x02"), encoded), zero) for encoded in fields
        )
        return F.when(value.is_object, F.concat(F.lit(b""), *unions))


@dataclass(frozen=True)
class ProtobufMessage:
    """A proto2 message whose optional and repeated fields are numbered from 1.

    Protobuf has no nested arrays, so inner arrays are wrapped in a message with one `items` field.
    """

    name: str
    fields: Sequence[Field]
    file_suffix = "proto"

    def schema_text(self) -> str:
        """Return the `.proto` schema. Nested messages are declared inside their parent."""
        lines = self._declared(self.fields, *_sanitize_identifiers([self.name]))
        return "\n".join(['syntax = "proto2";', "", *lines, ""])

    def encode(self, document: Json) -> Column:
        """Encode an object in the Protobuf wire format, without framing or a schema ID."""
        return self._body(self.fields, document)

    def _declared(self, fields: Sequence[Field], name: str) -> list[str]:
        names = [field.name for field in fields]
        names, lines = _sanitize_identifiers([*names, *map(str.title, names)]), []
        for number, (field, field_name) in enumerate(zip(fields, names), 1):
            dtype = field.full_type
            type_name = names[len(fields) + number - 1]
            label, item_type = (
                ("repeated", dtype.item)
                if isinstance(dtype, Array)
                else ("optional", dtype)
            )
            if isinstance(item_type, str):
                type_name = _PROTOBUF_TYPES[item_type][0]
            else:
                nested_fields = (
                    [Field("items", item_type)]
                    if isinstance(item_type, Array)
                    else item_type
                )
                lines += self._declared(nested_fields, type_name)
            lines.append(f"{label} {type_name} {field_name} = {number};")
        return [f"message {name} {{", *(f"  {line}" for line in lines), "}"]

    def _body(self, fields: Sequence[Field], value: Json) -> Column:
        encoded = (
            self._field(n, f.full_type, f.within(value))
            for n, f in enumerate(fields, 1)
        )
        return F.concat(F.lit(b""), *encoded)

    def _field(self, number: int, dtype: FieldType, value: Json) -> Column:
        item_type = dtype.item if isinstance(dtype, Array) else dtype
        _, wire_type = _PROTOBUF_TYPES[
            item_type if isinstance(item_type, str) else "string"
        ]
        tag = _encode_varint(F.lit(number << 3 | wire_type))

        def encode_with_tag(item: Json) -> Column:
            return F.concat(tag, self._payload(item_type, item))

        if isinstance(dtype, Array):
            return F.coalesce(
                _concat_encoded(value.elements, lambda x: encode_with_tag(Json(x))),
                F.lit(b""),
            )
        return F.coalesce(encode_with_tag(value), F.lit(b""))

    def _payload(self, dtype: FieldType, value: Json) -> Column:
        """Encode the payload that follows a field tag, or return null on a type mismatch."""
        if isinstance(dtype, str):
            return _encode_json_scalar(dtype, value, _encode_varint)
        if isinstance(dtype, Array):
            body = F.when(F.isnotnull(value.length), self._field(1, dtype, value))
        else:
            body = F.when(value.is_object, self._body(dtype, value))
        return bind_once(
            body, lambda encoded: F.concat(_encode_varint(F.length(encoded)), encoded)
        )


def encode_cells(cells: Column, use_avro: Column) -> Column:
    """Encode a message whose fields vary by row, as Avro if `use_avro` and otherwise as Protobuf.

    Each cell is a struct of `string`, `double` and `boolean`, of which at most one is non-null.
    """

    def encode_cell(cell: Column, index: Column) -> Column:
        encoded = []
        for name in ("string", "double", "boolean"):
            tag = _encode_varint((index + 1) * 8 + _PROTOBUF_TYPES[name][1])
            avro = F.concat(
                F.lit(b"\x02"), _encode_scalar(name, cell[name], _encode_zigzag)
            )
            protobuf = F.concat(tag, _encode_scalar(name, cell[name], _encode_varint))
            encoded.append(
                F.when(
                    F.isnotnull(cell[name]), F.when(use_avro, avro).otherwise(protobuf)
                )
            )
        return F.coalesce(
            *encoded, F.when(use_avro, F.lit(b"\x00")).otherwise(F.lit(b""))
        )

    return F.aggregate(
        F.transform(cells, encode_cell), F.lit(b""), lambda acc, x: F.concat(acc, x)
    )


def _sanitize_identifiers(names: Sequence[str]) -> list[str]:
    """Return unique identifiers valid in both formats, e.g. `_odata_etag` for `@odata.etag`."""
    identifiers = []
    for name in names:
        name = re.sub(r"\W|\A(?=\d|\Z)", "_", name, flags=re.ASCII)
        while name in identifiers:
            name += "_"
        identifiers.append(name)
    return identifiers


def _encode_json_scalar(dtype: str, value: Json, encode_int: Encoder) -> Column:
    scalar = getattr(value, _READERS[dtype])
    return bind_once(
        scalar, lambda x: F.when(F.isnotnull(x), _encode_scalar(dtype, x, encode_int))
    )


def _encode_scalar(dtype: str, value: Column, encode_int: Encoder) -> Column:
    if dtype == "string":
        return F.concat(encode_int(F.octet_length(value)), value.cast("binary"))
    if dtype == "double":
        return _encode_double_le(value)
    if dtype == "boolean":
        return F.when(value, F.lit(b"\x01")).otherwise(F.lit(b"\x00"))
    return encode_int(value)


def _encode_varint(number: Column) -> Column:
    """Encode a varint: seven bits per byte, low bits first, with the MSB as continuation bit."""
    number = number.cast("bigint")

    def encode_byte(shift: Column) -> Column:
        remaining = F.call_function("shiftrightunsigned", number, shift)
        continuation_bit = F.when(remaining.between(0, 127), 0).otherwise(128)
        value = F.pmod(remaining, F.lit(128)) + continuation_bit
        return F.when(remaining != 0, F.unhex(F.hex(value))).otherwise(F.lit(b""))

    multi_byte = _concat_encoded(F.sequence(F.lit(0), F.lit(63), F.lit(7)), encode_byte)
    return F.when(number.between(0, 127), F.unhex(F.hex(number))).otherwise(multi_byte)


def _encode_zigzag(number: Column) -> Column:
    number = number.cast("bigint")
    return _encode_varint(F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63)))


def _encode_double_le(value: Column) -> Column:
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), value).cast(
        "bigint"
    )
    little_endian_hex = F.regexp_replace(
        F.lpad(F.hex(bits), 16, "0"), "(..)" * 8, "$8$7$6$5$4$3$2$1"
    )
    return F.unhex(little_endian_hex)


def _concat_encoded(items: Column, encode_item: Encoder = lambda x: x) -> Column:
    return F.unhex(
        F.array_join(F.transform(items, lambda item: F.hex(encode_item(item))), "")
    )

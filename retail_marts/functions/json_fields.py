"""Typed, kind-checked extraction of JSON message fields.

A payload is parsed once with ``from_json``, which matches field names case-sensitively, into a
struct of VARIANTs, which keep the JSON kind of every value, or of plain numbers and dates where
the parser checks the kind itself (``parse_typed``). A field is
filled only when its JSON kind fits the contract type, so a quoted number never becomes an
int and a number never becomes a string. A payload that is not a JSON object (NULL, empty,
truncated, an array, more than one value) leaves every field NULL. All of it is built-in Spark SQL, so decoding
stays in the JVM and works on batch and streaming frames alike.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_marts.functions.text import leading_iso_date


def _parse_as(value: Column, fields: str) -> Column:
    """bytes or text -> array with a struct of ``fields`` (a schema string) for each object: one for an
    object, one per element for an array of objects. NULL where the text is not exactly one such value.

    Spark's JSON parsers stop after the first value and overlook what follows. So the text is parsed as a part
    of a longer one whose end, its own length, is only found if the text is a single complete value.
    """
    def parse(text: Column) -> Column:
        is_array = F.ltrim(text, F.lit(" \t\r\n")).startswith("[")
        size = F.octet_length(text)
        whole = F.concat(F.when(is_array, '{"~value":[').otherwise('{"~value":[['), text,
                         F.when(is_array, '],"~size":').otherwise(']],"~size":'), size, F.lit("}"))
        parsed = F.from_json(whole, f"struct<`~value`: array<array<struct<{fields}>>>, `~size`: int>",
                             {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

        def complete(whole: Column) -> Column:
            return F.when((whole["~size"] == size) & (F.size(whole["~value"]) == 1), F.get(whole["~value"], F.lit(0)))

        return _named(parsed, complete)

    return _named(value.cast("string"), parse)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` as the argument of a lambda, so that it is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_objects(value: Column, names: Sequence[str]) -> Column:
    """bytes or text -> array with a struct of VARIANT fields named ``names`` for each object: one for an
    object, one per element for an array of objects. NULL where the text is not exactly one such value."""
    return _parse_as(value, ", ".join(f"`{n}`: variant" for n in names))


def _object_text(value: Column) -> Column:
    text = F.ltrim(value.cast("string"), F.lit(" \t\r\n"))
    return F.when(text.startswith("{"), text)


def parse_fields(value: Column, names: Sequence[str]) -> Column:
    """bytes or text -> struct of VARIANT fields named ``names``; NULL where the payload is not exactly one JSON
    object."""
    return F.get(parse_objects(_object_text(value), names), F.lit(0))


# Types that the parser itself fills from the right JSON kind only, and dates: nothing but a string begins like one.
_PLAIN_TYPES = {"int": "int", "bigint": "bigint", "double": "double", "date": "string"}


def parse_typed(value: Column, types: Mapping[str, str]) -> Column:
    """Like ``parse_fields``, for ``parsed_value``: numbers and dates are read as such, which costs far less
    than a VARIANT; only the other fields need one to tell their JSON kind. A number of the wrong kind leaves the
    other fields as they are, as long as ``spark.sql.json.enablePartialResults`` has its default, true."""
    fields = ", ".join(f"`{n}`: {_PLAIN_TYPES.get(t, 'variant')}" for n, t in types.items())
    return F.get(_parse_as(_object_text(value), fields), F.lit(0))


def parsed_value(field: Column, data_type: str) -> Column:
    """The field of ``parse_typed`` as ``data_type`` when its JSON kind fits, else NULL."""
    if data_type == "date":
        return leading_iso_date(field)
    if data_type == "double":
        return field + F.lit(0.0)  # -0.0 reads as 0.0
    return field if data_type in _PLAIN_TYPES else typed_value(field, data_type)


def kind_of(field: Column) -> Column:
    """JSON kind of a VARIANT field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID
    (JSON null), OBJECT<..>, ARRAY<..>; NULL when the field is absent."""
    return F.schema_of_variant(field)


def _is_integer_kind(kind: Column) -> Column:
    return kind == "BIGINT"


def _is_number_kind(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def typed_value(field: Column, data_type: str) -> Column:
    """The VARIANT field as ``data_type`` when its JSON kind fits, else NULL."""
    kind = kind_of(field)
    if data_type == "string":
        return F.when(kind == "STRING", F.variant_get(field, "$", "string"))
    if data_type in ("int", "bigint"):
        return F.when(_is_integer_kind(kind), F.try_variant_get(field, "$", data_type))
    if data_type in ("double", "float"):
        return F.when(_is_number_kind(kind), F.try_variant_get(field, "$", data_type))
    if data_type == "date":
        return F.when(kind == "STRING", leading_iso_date(F.variant_get(field, "$", "string")))
    if data_type == "timestamp":
        return F.when(kind == "STRING", F.try_to_timestamp(F.variant_get(field, "$", "string")))
    if data_type == "boolean":
        return F.when(kind == "BOOLEAN", F.variant_get(field, "$", "boolean"))
    raise ValueError(f"unsupported contract type {data_type!r}")


def kind_fits(kind: Column, data_type: str) -> Column:
    """Whether a field of JSON kind ``kind`` can hold a value of ``data_type``."""
    if data_type in ("string", "date", "timestamp"):
        return kind == "STRING"
    if data_type in ("int", "bigint"):
        return _is_integer_kind(kind)
    if data_type in ("double", "float"):
        return _is_number_kind(kind)
    if data_type == "boolean":
        return kind == "BOOLEAN"
    raise ValueError(f"unsupported contract type {data_type!r}")


def value_is_bad(field: Column, data_type: str) -> Column:
    """True when the field is present with a non-null value of the wrong JSON kind (or, for
    dates, text that does not begin with a valid date; for ints, a value out of range)."""
    kind = kind_of(field)
    present = kind.isNotNull() & (kind != "VOID")
    if data_type in ("date", "timestamp", "int"):
        return present & typed_value(field, data_type).isNull()
    return present & ~kind_fits(kind, data_type)

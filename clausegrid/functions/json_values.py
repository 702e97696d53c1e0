"""Typed accessors for parsed JSON (variant) values.

Request bodies, stored answers and model responses are untrusted. A field that is missing, null or of the wrong
type is read as null. There is no type coercion: "1" is not an integer and 1 is not a string.
Each accessor takes a value and an optional field name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.logic import holds
from clausegrid.functions.text import ColumnOrName, as_column

# Integers that overflow 64 bits are parsed as decimals with 19 or more digits.
_INTEGER_TYPES = r"BIGINT|DECIMAL\((?:19|[23]\d),0\)"


def json_field(value: ColumnOrName, field: str | None) -> Column:
    return (
        as_column(value)
        if field is None
        else F.try_variant_get(value, f"$.{field}", "variant")
    )


def _cast(value: ColumnOrName, field: str | None, sql_type: str) -> Column:
    return F.try_variant_get(value, "$" if field is None else f"$.{field}", sql_type)


def _type(value: ColumnOrName, field: str | None) -> Column:
    return F.schema_of_variant(json_field(value, field))


def json_string(value: ColumnOrName, field: str | None = None) -> Column:
    return F.when(_type(value, field) == "STRING", _cast(value, field, "string"))


def json_long(value: ColumnOrName, field: str | None = None) -> Column:
    return F.when(_type(value, field) == "BIGINT", _cast(value, field, "bigint"))


def json_int(value: ColumnOrName, field: str | None = None) -> Column:
    return F.when(_type(value, field) == "BIGINT", _cast(value, field, "int"))


def json_number(value: ColumnOrName, field: str | None = None) -> Column:
    return F.when(
        _type(value, field).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        _cast(value, field, "double"),
    )


def json_string_or_digits(value: ColumnOrName, field: str | None = None) -> Column:
    """Read a JSON string or integer as a string."""
    return F.when(
        _type(value, field).rlike(rf"^(?:STRING|{_INTEGER_TYPES})"),
        _cast(value, field, "string"),
    )


def json_list(value: ColumnOrName, field: str | None = None) -> Column:
    return _cast(value, field, "array<variant>")


def json_strings(value: ColumnOrName, field: str | None = None) -> Column:
    """Return the string elements of a JSON array in order, dropping all other elements."""
    return F.array_compact(
        F.transform(json_list(value, field), lambda element: json_string(element))
    )


def json_members(value: ColumnOrName) -> Column:
    """Convert a JSON object to a map from field name to value."""
    return _cast(value, None, "map<string,variant>")


def is_json_object(value: ColumnOrName) -> Column:
    return F.isnotnull(_cast(value, None, "struct<any:variant>"))


def is_json_true(value: ColumnOrName, field: str | None = None) -> Column:
    return holds(
        F.when(_type(value, field) == "BOOLEAN", _cast(value, field, "boolean"))
    )


def is_json_null(value: ColumnOrName, field: str | None = None) -> Column:
    """Return true for an explicit JSON null and false for a missing value."""
    return F.is_variant_null(json_field(value, field))


def json_array_text(elements: ColumnOrName) -> Column:
    """Build a JSON array string from already serialized elements, skipping nulls."""
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))

"""Strict parsing of JSON lines.

Only the requested leaf fields are parsed, as variants, which preserve the JSON type. This lets
conversions distinguish the ID ``"5"`` from the number ``5``. It also isolates them from the rest
of a well-formed line, such as mistyped or duplicate fields.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    initcap,
    lit,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from starcast.functions.text_values import flag_or_numeral, iso_date, numeral

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_line(line: Column, paths: Iterable[str]) -> Column:
    """Parse the given dotted paths from a JSON line. Unwrap with ``extract_single_object``.

    Spark's parser stops after the first value and ignores trailing text. To detect this, the line
    is wrapped in an array followed by its checksum. The parser only reads the checksum back
    correctly if the entire line is well formed.
    """
    record_schema = _record_schema([path.split(".") for path in paths])
    checksum = xxhash64(line).cast("string")
    wrapped = concat(lit('{"values":['), line, lit('],"seal":'), checksum, lit("}"))
    schema = f"values array<{record_schema}>, seal bigint, corrupt string"
    return from_json(wrapped, schema, _STRICT_JSON)


def extract_single_object(parsed: Column, line: Column, paths: Iterable[str]) -> Column:
    """Return the parsed fields, or null unless the line is exactly one JSON object."""
    is_well_formed = parsed["corrupt"].isNull()
    if any("." in path for path in paths):
        # Spark also marks a line corrupt if a parent field is not an object. Reparse those rare
        # lines with no fields to check only the syntax.
        is_well_formed |= parse_line(line, [])["corrupt"].isNull()
    is_valid = (parsed["seal"] == xxhash64(line)) & is_well_formed
    return when(is_valid & (size(parsed["values"]) == 1), get(parsed["values"], 0))


def get_path(record: Column, path: str) -> Column:
    """Return the value at a dotted path, or null if a parent is missing, null or not an object."""
    return reduce(lambda parent, name: parent[name], path.split("."), record)


def json_string(value: Column) -> Column:
    """Decode a JSON string, returning null for any other type."""
    return when(_has_type(value, "STRING"), value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Convert a JSON number or a plain decimal string to a double."""
    return when(_has_type(value, "STRING"), numeral(value.try_cast("string"))).when(
        ~_has_type(value, "BOOLEAN"), value.try_cast("double")
    )


def json_flag_or_number(value: Column) -> Column:
    """Convert like ``json_number``, also mapping true and "True" to 1, false and "False" to 0."""
    return when(
        _has_type(value, "STRING"), flag_or_numeral(value.try_cast("string"))
    ).otherwise(value.try_cast("double"))


def json_date(value: Column) -> Column:
    """Parse a JSON string in strict yyyy-MM-dd format as a date."""
    return iso_date(json_string(value))


def json_text(value: Column) -> Column:
    """Cast any value to a string, with booleans as "True" and "False" to match attribute values."""
    text = value.try_cast("string")
    return when(_has_type(value, "BOOLEAN"), initcap(text)).otherwise(text)


def _record_schema(paths: Sequence[Sequence[str]]) -> str:
    fields = []
    for name in dict.fromkeys(path[0] for path in paths):
        child_paths = [path[1:] for path in paths if path[0] == name and path[1:]]
        fields.append(
            f"`{name}`: {_record_schema(child_paths) if child_paths else 'variant'}"
        )
    return f"struct<{', '.join(fields)}>"


def _has_type(value: Column, type_name: str) -> Column:
    return schema_of_variant(value) == type_name

"""Helpers for detecting JSON types after Spark has parsed the values as strings.

Parsed as strings, the number 12 and the string "12" are indistinguishable. Prefixing every JSON
string with a marker before parsing preserves the distinction without affecting JSON validity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tripflow.schemas import build_schema

STRING_MARKER = " "
CORRUPT_RECORD_FIELD = "_fault"

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'


def decode_payload(payload: Column) -> Column:
    """Decode message bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object, keeping the raw text in `CORRUPT_RECORD_FIELD` on a schema mismatch."""
    options = {
        "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
        "allowSingleQuotes": "false",
    }
    return F.from_json(
        text, build_schema(schema, **{CORRUPT_RECORD_FIELD: StringType()}), options
    )


def mark_strings(text: Column) -> Column:
    """Prefix the content of every JSON string, including keys, with `STRING_MARKER`.

    After a closing quote the marker is harmless whitespace, so text without escaped quotes takes
    a fast path that appends it to every quote instead of matching string literals.
    """
    regex_path = F.regexp_replace(text, _STRING_LITERAL, f'"{STRING_MARKER}$1"')
    fast_path = F.replace(text, F.lit('"'), F.lit(f'"{STRING_MARKER}'))
    return F.when(text.contains('\\"'), regex_path).otherwise(fast_path)


def get_numeric_field(
    marked_object: Column, name: str, numeric_type: DataType
) -> Column:
    """Cast a marked JSON field from text to `numeric_type`; null if not a number of that type."""
    text = marked_object[STRING_MARKER + name]
    return F.when(~text.startswith(STRING_MARKER), text.try_cast(numeric_type))


def json_type(marked_value: Column) -> Column:
    """Return the JSON type of a value that was read as text from marked JSON."""
    first_char = F.substring(marked_value, 1, 1)
    return (
        F.when(marked_value.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )

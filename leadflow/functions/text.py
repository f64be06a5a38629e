"""String helpers for contact data normalization and strict CSV and JSON parsing."""

from __future__ import annotations

from secrets import token_hex
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Matches one CSV field and its trailing comma, anchored to the end of the previous match.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_text"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def normalize_text(text: Column) -> Column:
    """Normalize a name or address for comparison: trim spaces and lowercase ASCII letters."""
    return ascii_lower(F.trim(text))


def split_csv_record(record: Column) -> Column:
    """The fields of one CSV record, quotes still on, up to the first stray or unclosed quote.

    `from_csv` reads `""` and an empty field alike, while a database dump uses the first for
    empty text and the second for null.
    """
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a field from `split_csv_record`; null for an unquoted empty field."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse `text` with `schema`; null unless it is exactly one complete JSON object.

    `from_json` stops after the first value and ignores trailing content. To detect that, the text
    is parsed as the first element of an array and accepted only if a sentinel comes next. The
    sentinel is random, so the input cannot spoof it.
    """
    sentinel = token_hex()
    extended_schema = StructType(
        [*schema.fields, StructField(_END_SENTINEL, StringType())]
    )
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"{sentinel}"}}]'))
    parsed = F.from_json(wrapped, ArrayType(extended_schema), _STRICT_JSON_OPTIONS)

    def extract_single_object(values: Column) -> Column:
        return F.when(F.get(values, 1)[_END_SENTINEL] == sentinel, F.get(values, 0))

    # The one-element array binds the result to a lambda variable, so the text is parsed only once.
    return F.transform(F.array(parsed), extract_single_object)[0]


def to_json_string(value: Column) -> Column:
    """Serialize any value, including scalars, to JSON, preserving null fields and accents."""
    json_array = F.to_json(F.array(value), {"ignoreNullFields": "false"})
    return F.regexp_extract(json_array, r"(?s)^\[(.*)\]\z", 1)

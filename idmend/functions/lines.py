"""Strict parsing of individual CSV and JSON input lines.

Spark's built-in readers are lenient: they accept an unclosed quote, ignore text after a JSON object
and cast "2024-04-01" to a timestamp. Truncated or malformed lines must be detected instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from idmend.functions.conversions import TIME_COLUMNS

FIELDS = ("unique_key", "conversion_id", "customer_id", *TIME_COLUMNS)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"

_JSON_ARRAY_SCHEMA = ArrayType(
    StructType([StructField(name, StringType()) for name in FIELDS])
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Match from the end of the previous number through the next numeric value, skipping string literals.
_JSON_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)

_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def split_csv(line: Column) -> Column:
    """Split a CSV line into values; null if a quoted field is malformed. Unquoted empty fields become null."""
    simple_fields = F.transform(F.split(line, ","), _parse_unquoted_field)
    quote_aware_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),")),
        _parse_csv_field,
    )
    return F.when(~line.contains('"'), simple_fields).when(
        line.rlike(_CSV_LINE), quote_aware_fields
    )


def _parse_unquoted_field(field: Column) -> Column:
    return F.when(field != "", field)


def _parse_csv_field(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(_parse_unquoted_field(field))


def parse_json_line(line: Column) -> Column:
    """Parse a JSON line into a struct; null unless it is exactly one complete object. Numbers are kept verbatim.

    The line is wrapped in an array that ends with a sentinel. Trailing content either invalidates the
    array or shifts the sentinel. The sentinel is a hash of the line, so the line itself can't contain it.
    """
    sentinel = F.md5(line)
    with_quoted_numbers = F.regexp_replace(line, _JSON_NUMBER, '$1"$2"')
    json_array = F.concat(
        F.lit("["),
        with_quoted_numbers,
        F.lit(f',{{"{FIELDS[0]}":"'),
        sentinel,
        F.lit('"}]'),
    )

    def extract_single_object(objects: Column) -> Column:
        return F.when(
            (F.size(objects) == 2) & (F.get(objects, 1)[FIELDS[0]] == sentinel),
            F.get(objects, 0),
        )

    return F.transform(
        F.array(F.from_json(json_array, _JSON_ARRAY_SCHEMA, _STRICT_JSON_OPTIONS)),
        extract_single_object,
    )[0]


def parse_time(text: Column) -> Column:
    """Parse `text` as a timestamp; null unless it is valid and formatted as `yyyy-MM-dd HH:mm:ss`."""
    timestamp = text.try_cast("timestamp_ntz")
    round_trips = timestamp.cast("string") == text
    return F.when(
        round_trips & (F.octet_length(text) == _TIME_LENGTH) & ~text.startswith("0000"),
        timestamp,
    )

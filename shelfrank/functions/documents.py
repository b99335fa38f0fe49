"""Parse entire CSV and JSON documents stored in a string column.

Spark's file readers require one schema for all files and keep the leading records of a malformed file. Uploads and feed
responses each have their own schema and must be validated as a whole, so they are parsed with expressions instead.
"""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in an uploaded CSV file.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_PREAMBLE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
# JSON numbers that Spark would reformat: everything except plain integers.
_JSON_FLOAT_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|-0"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def parse_csv_records(text: Column) -> Column:
    """Parse a CSV document, including its header, into an array of arrays of unquoted fields.

    A byte order mark and empty lines are skipped. Quoted fields may contain commas, line breaks and doubled quotes.
    """
    records = F.regexp_extract_all(
        F.regexp_replace(text, _PREAMBLE_PATTERN, ""), F.lit(_RECORD_PATTERN)
    )
    return F.transform(F.array_remove(records, ""), _split_csv_fields)


def parse_csv_header(text: Column) -> Column:
    """Return the first record of :func:`parse_csv_records` without parsing the rest, or null if there is none."""
    return let(
        F.nullif(
            F.regexp_extract(text, _PREAMBLE_PATTERN + _RECORD_PATTERN, 1), F.lit("")
        ),
        _split_csv_fields,
    )


def _split_csv_fields(record: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def get_csv_field(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is absent or one of ``MISSING_TOKENS``."""
    field = F.get(fields, index)
    return F.when(~field.isin(*MISSING_TOKENS), field)


def parse_json_document(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one standard JSON value matching ``schema``, or return null."""
    return F.get(_parse_json_value(text, schema), 0)


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one standard JSON value."""
    return _parse_json_value(text, "string").isNotNull()


def parse_json_records(text: Column) -> Column:
    """Parse a complete JSON array of objects into an array of maps. Return null for any other input.

    Non-string values are returned as JSON text.
    """
    return let(
        parse_json_document(text, "array<map<string, string>>"),
        lambda records: F.when(
            F.forall(records, lambda record: record.isNotNull()), records
        ),
    )


def quote_json_numbers(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numbers under ``keys`` so that ``1.50`` is not read as ``1.5``. Malformed JSON stays malformed."""
    member_pattern = rf'("(?:{"|".join(map(re.escape, keys))})"\s*+:\s*+)({_JSON_FLOAT_PATTERN})(?=\s*+[,}}])'
    return F.regexp_replace(text, member_pattern, '$1"$2"')


def _parse_json_value(text: Column, schema: str) -> Column:
    """Parse the single JSON value in ``text`` into a one-element array, or return null."""

    # from_json stops after the first value, so wrap the text in an envelope that trailing content would invalidate.
    # Input that closes the envelope early would have to contain its own digest, and input that reopens it adds a key.
    def parse_with_envelope(json_text: Column, digest: Column) -> Column:
        def extract_content(parsed: Column) -> Column:
            is_intact = parsed.rejected.isNull() & (
                F.map_keys(parsed.frame) == F.array(F.lit("content"), digest)
            )
            return F.when(
                is_intact & (F.size(parsed.frame["content"]) == 1),
                parsed.frame["content"],
            )

        envelope = F.concat(
            F.lit('{"frame":{"content":['),
            json_text,
            F.lit('],"'),
            digest,
            F.lit('":[]}}'),
        )
        return let(
            F.from_json(
                envelope,
                f"frame map<string, array<{schema}>>, rejected string",
                _STRICT_JSON_OPTIONS,
            ),
            extract_content,
        )

    return let(
        text,
        lambda json_text: let(
            F.md5(json_text), lambda digest: parse_with_envelope(json_text, digest)
        ),
    )

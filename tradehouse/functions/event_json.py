"""JSON serialization, parsing and validation of order line events.

Spark's JSON reader is more lenient than the record format: it ignores trailing content after the
first object, accepts quoted amounts, and cannot distinguish a missing key from a null. The checks
here cover those cases. Each has a cheap fast path for typical records, so that only unusual
records are parsed a second time. They depend on the columns produced by ``parsed_columns``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from tradehouse.schemas import AMOUNTS, EVENT, TEXT, schema

_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TEXT_PATTERNS = {
    "event_time": rf"^{_DAY_PATTERN} \d\d:\d\d:\d\d(\.\d{{3}})?\z",
    "dt": rf"^{_DAY_PATTERN}\z",
}
_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSED_SCHEMA = schema(
    **{
        field.name: TEXT if field.name in _TEXT_PATTERNS else field.dataType
        for field in EVENT
    },
    **{_CORRUPT_RECORD_COLUMN: TEXT},
)


def event_payload() -> Column:
    """Serialize the event columns as a compact JSON object with second-precision timestamps."""
    options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "ignoreNullFields": "false"}
    return to_json(struct(*EVENT.names), options)


def needs_strict_parsing(text: Column) -> Column:
    """Flag records that may have a quoted amount, an amount with an exponent or Unicode escapes."""
    return text.rlike(r'amount"\s*+:\s*+(?:"|[-.\d]++[eE])') | text.contains(r"\u")


def parse_record(text: Column, strict: Column) -> Column:
    """Parse a JSON record into a struct, leaving the date and timestamp as strings."""
    # Cap exponents: rounding 1e999999999 to cents takes minutes; 1e9999 gives the same result fast.
    capped = regexp_replace(text, r"(?<=\d[eE][-+]?)0*+\d{4,}", "9999")
    options = _STRICT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
    }
    return from_json(when(strict, capped).otherwise(text), _PARSED_SCHEMA, options)


def parsed_columns(parsed: Column) -> dict[str, Column]:
    """Return a parsed record's typed event columns, plus the helper columns for validation."""
    columns = {name: parsed[name] for name in _PARSED_SCHEMA.names}
    for name, pattern in _TEXT_PATTERNS.items():
        text = columns[f"_{name}_text"] = columns[name]
        columns[name] = when(text.rlike(pattern), text.try_cast(EVENT[name].dataType))
    return columns


def _is_braced(text: Column) -> Column:
    return text.startswith("{") & text.endswith("}")


def strip_padding(text: Column, padding: str) -> Column:
    """Trim ``padding`` characters from both ends of ``text``; null becomes an empty string."""
    return coalesce(when(_is_braced(text), text), btrim(text, lit(padding)), lit(""))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def is_single_json_object(text: Column, strict: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, with no leading or trailing content."""
    # Slicing bytes is a plain copy, while slicing characters requires decoding them all.
    prefix = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    is_flat_object = isnull(_CORRUPT_RECORD_COLUMN) & ~prefix.contains("}")
    # The parser accepts some non-ASCII letters as hexadecimal digits.
    has_invalid_escape = strict & text.rlike(r"(?<!\\)(?:\\\\)*+\\u(?!\p{XDigit}{4})")
    return (
        _is_braced(text)
        & ~has_invalid_escape
        & (is_flat_object | _is_single_json_value(text))
    )


def _is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is one complete JSON value by parsing ``[text, sentinel]``.

    The sentinel must be the second element. It holds the hash of ``text``, so the input cannot
    spoof it.
    """
    digest = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"digest":"'), digest, lit('"}]'))
    sentinel = get(
        from_json(wrapped, "array<struct<digest:string>>", _STRICT_JSON_OPTIONS), 1
    )
    return sentinel["digest"].eqNullSafe(digest)


def has_bad_value(text: Column, strict: Column) -> Column:
    """Check whether any event field has a value that is invalid for its type."""
    is_invalid = isnotnull(_CORRUPT_RECORD_COLUMN)
    for name in _TEXT_PATTERNS:
        is_invalid |= isnotnull(f"_{name}_text") & isnull(name)
    return is_invalid | (strict & _has_quoted_amount(text))


def _has_quoted_amount(text: Column) -> Column:
    amounts = from_json(text, ", ".join(f"{name} variant" for name in AMOUNTS.names))
    amount_types = array(*(schema_of_variant(amounts[name]) for name in AMOUNTS.names))
    return array_contains(amount_types, "STRING").eqNullSafe(True)


def missing_keys(text: Column) -> Column:
    """Return the missing event keys in column order. A key set to null counts as present."""
    has_null = expr(" OR ".join(f"{name} IS NULL" for name in EVENT.names))
    missing = array_except(lit(EVENT.names), json_object_keys(text))
    return when(has_null, missing).otherwise(array().cast("array<string>"))

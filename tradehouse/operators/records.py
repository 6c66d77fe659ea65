"""Parse and serialize event records. All functions support batch and streaming DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    format_string,
    isnull,
    lit,
    raise_error,
    when,
)

from tradehouse.functions import event_json
from tradehouse.schemas import EVENT

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
NULL_KEY = "null_key"

# Whitespace allowed around the JSON object in file lines and topic records, respectively.
_LINE_PADDING = " \t"
_RECORD_PADDING = " \t\r\n"


def _parse_with_status(
    df: DataFrame,
    json_text: Column,
    on_error: Callable[[str], Column] = lit,
    require_key: bool = False,
) -> DataFrame:
    """Add ``status``, ``missing_keys`` and the event columns (null unless the status is ``ok``).

    The status is exploded from a single-element array so that it is evaluated exactly once per
    row. With a plain column, the optimizer would inline the expression, including the JSON
    parsing, into every downstream filter, or prune it if unused.
    """
    trimmed = col("_text")
    needs_strict = col("_unusual")
    status = (
        when(event_json.is_blank(trimmed), on_error(BLANK))
        .when(
            ~event_json.is_single_json_object(trimmed, needs_strict),
            on_error(MALFORMED),
        )
        .when(event_json.has_bad_value(trimmed, needs_strict), on_error(BAD_VALUE))
        .when(isnull("event_id") & require_key, on_error(NULL_KEY))
        .otherwise(OK)
    )
    is_object = ~col("status").isin(BLANK, MALFORMED)
    return (
        df.withColumn("_text", json_text)
        .withColumn("_unusual", event_json.needs_strict_parsing(trimmed))
        .withColumn("_parsed", event_json.parse_record(trimmed, needs_strict))
        .withColumns(event_json.parsed_columns(col("_parsed")))
        .withColumn("_status", status)
        .withColumn("status", explode(array("_status")))
        .withColumn("missing_keys", when(is_object, event_json.missing_keys(trimmed)))
        .selectExpr(
            *df.columns,
            "status",
            "missing_keys",
            *(f"IF(status = '{OK}', {name}, NULL) AS {name}" for name in EVENT.names),
        )
    )


def _make_error_raiser(error_prefix: Column) -> Callable[[str], Column]:
    return lambda status: raise_error(concat(error_prefix, lit(f": {status}")))


def _trimmed_line() -> Column:
    return event_json.strip_padding(col("line_text"), _LINE_PADDING)


def inspect_lines(lines: DataFrame, require_key: bool = False) -> DataFrame:
    """Parse and validate ``line_text``, preserving all input rows and columns.

    ``status`` is ``blank``, ``malformed`` (not exactly one JSON object), ``bad_value`` (a value
    invalid for its type), ``null_key`` (no ``event_id`` when ``require_key`` is set) or ``ok``.
    ``missing_keys`` lists the event keys absent from the JSON object.
    """
    return _parse_with_status(lines, _trimmed_line(), require_key=require_key)


def decode_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return each line's position, status and event columns. ``strict`` fails on invalid lines."""
    error_prefix = format_string(
        "Cannot decode line %d of file %d", "line_no", "file_id"
    )
    decoded = _parse_with_status(
        lines, _trimmed_line(), _make_error_raiser(error_prefix) if strict else lit
    )
    return decoded.select("file_id", "line_no", "status", *EVENT.names)


def decode_events(records: DataFrame) -> DataFrame:
    """Replace the ``payload`` of each topic record with the parsed event columns.

    A record that cannot be decoded or has no ``event_id`` fails the job, regardless of downstream
    column pruning or date filters, because skipping it would silently change the metrics.
    """
    payload = event_json.strip_padding(col("payload"), _RECORD_PADDING)
    error_prefix = format_string(
        "Cannot accept the record at offset %d", "record_offset"
    )
    decoded = _parse_with_status(
        records, payload, _make_error_raiser(error_prefix), require_key=True
    )
    return decoded.drop("payload", "status", "missing_keys")


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each order line to a JSON ``payload`` that round-trips without loss."""
    return events.select(event_json.event_payload().alias("payload"))

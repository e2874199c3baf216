"""Read and parse captured polls from JSON Lines files, one capture per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewell.functions import json
from ratewell.functions.large_json import project_json_object
from ratewell.sources.text import add_line_numbers, with_file_metadata

# Timestamps are read as strings because Spark's parser would also accept time zones and date-only values.
_JSON_FIELD_TYPES = {
    "poll_id": "bigint",
    "requested_at": "string",
    "completed_at": "string",
    "failure_kind": "string",
    "failure_detail": "string",
    "http_status": "int",
    "http_reason": "string",
    "body": "string",
    "probe_ok": "boolean",
}
POLL_COLUMNS = tuple(_JSON_FIELD_TYPES)
_TIMESTAMP_COLUMNS = ("requested_at", "completed_at")
_NOT_BLANK = "trim(line) != ''"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?\z"


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captures from every file in a folder; ``file_id`` is the file's path."""
    return decode_capture_files(with_file_metadata(spark.read.text(folder)))


def decode_capture_files(raw_lines: DataFrame) -> DataFrame:
    """Decode unnumbered lines as in :func:`decode_captures` and add line numbers.

    Decoding runs before the checkpoint created by line numbering, so reusing the result does not repeat the parsing.
    """
    return add_line_numbers(_decode(raw_lines)).filter(f"valid OR {_NOT_BLANK}")


def decode_captures(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line``, adding a ``valid`` flag and the poll columns.

    A line is valid if it is a single JSON object with the declared field types, a poll id and both timestamps.
    Invalid lines have null poll columns, and the raw ``line`` is retained only for them.
    """
    return _decode(lines.filter(_NOT_BLANK))


def get_valid_polls(captures: DataFrame) -> DataFrame:
    return captures.filter("valid").select(*POLL_COLUMNS)


def get_invalid_lines(captures: DataFrame) -> DataFrame:
    """Return the invalid captures with a ``reject_reason`` of ``not_json`` or ``not_a_poll``."""
    is_json = (
        F.expr(json.is_json("line"))
        | project_json_object(F.col("line"), {}).isNotNull()
    )
    reason = F.when(is_json, "not_a_poll").otherwise("not_json")
    return captures.filter(~F.col("valid")).withColumn("reject_reason", reason)


def _decode(lines: DataFrame) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _JSON_FIELD_TYPES.items()
    )
    capture = typed_capture = F.col("capture")
    for name in _TIMESTAMP_COLUMNS:
        typed_capture = typed_capture.withField(
            name, _parse_timestamp_ntz(capture[name])
        )
    is_valid = F.expr(
        " AND ".join(
            f"capture.{name} IS NOT NULL" for name in ("poll_id", *_TIMESTAMP_COLUMNS)
        )
    )
    return (
        # The generator blocks predicate pushdown, so each line is parsed once regardless of downstream operations.
        lines.withColumn(
            "capture", F.expr(f"explode(array({json.parse_object('line', schema)}))")
        )
        .withColumn(
            "reduced",
            project_json_object(
                F.when(capture.isNull(), F.col("line")), _JSON_FIELD_TYPES
            ),
        )
        .withColumn(
            "capture",
            F.expr(f"coalesce(capture, {json.parse_object('reduced', schema)})"),
        )
        .withColumn("capture", typed_capture)
        .withColumn("capture", F.when(is_valid, capture))
        .select(
            *lines.columns,
            capture.isNotNull().alias("valid"),
            *[f"capture.{name}" for name in POLL_COLUMNS],
        )
        .withColumn("line", F.when(~F.col("valid"), F.col("line")))
    )


def _parse_timestamp_ntz(text: Column) -> Column:
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))

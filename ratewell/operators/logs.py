"""Parse collector log files into records and detect outages that appear only in those files."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.functions.numbers import percent_of
from ratewell.functions.times import SECOND, slot_number
from ratewell.operators.history import successful_requests
from ratewell.operators.sequence import SlicedSequence, nearest, running_sum
from ratewell.settings import POLL_INTERVAL
from ratewell.sources.scratch import checkpoint

# The first line of a log record has the format "time - logger - level - message".
LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
ERROR_LEVELS = ("ERROR", "CRITICAL")
SEPARATOR = " - "
_TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_HEADER = rf"\A{_TIME}{SEPARATOR}[^ ]+{SEPARATOR}(?:{'|'.join(LEVELS)}){SEPARATOR}"

# Message prefixes that identify health probe records.
PROBE_PASSED = "API health check passed"
PROBE_FAILED = "API health check failed"


def assign_lines_to_records(log_lines: DataFrame) -> DataFrame:
    """Deduplicate log lines and add ``record_no``, the line number of each line's record header.

    ``record_no`` is null for lines before a file's first header.
    """
    lines = _file_sequence(log_lines.distinct(), log_lines)
    header_no = F.when(_logged_at().isNotNull(), F.col("line_no"))
    return lines.with_running(record_no=nearest(header_no))


def assemble_log_records(assigned_lines: DataFrame) -> DataFrame:
    """Build one record per header from :func:`assign_lines_to_records`, appending continuation lines to the message."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    records = (
        assigned_lines.filter(F.col("record_no").isNotNull())
        .groupBy("file_id", "record_no")
        .agg(
            F.array_join(sorted_lines, "\n").alias("line"),
            F.count("*").alias("line_count"),
        )
    )
    return _with_header_fields(records).selectExpr(
        "file_id",
        "record_no AS line_no",
        "logged_at",
        "logger",
        "level",
        "message",
        "line_count",
    )


def headless_lines(assigned_lines: DataFrame) -> DataFrame:
    """Return the lines left unassigned by :func:`assign_lines_to_records` because their file starts mid-record."""
    return assigned_lines.filter(F.col("record_no").isNull()).drop("record_no")


def probe_outages(
    log_lines: DataFrame, requests: DataFrame, grace_period: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Find runs of consecutive failed health probes per log file. These are not recorded in the audit log.

    ``stored_successes`` counts the successes stored by all collectors from the run's start until ``grace_period``
    after its last failure. It is the difference of two cumulative counts, which avoids a range join to requests.
    """
    outages = checkpoint(
        _file_sequence(_extract_probes(log_lines), log_lines)
        .runs("failed", "logged_at")
        .filter("failed")
        .selectExpr(
            "file_id",
            "first.line_no AS first_line_no",
            "first.logged_at AS started_at",
            "last.logged_at AS last_failed_at",
            "length AS failed_probes",
            "next.logged_at AS recovered_at",
        )
    )
    intervals = outages.withColumns(
        {
            "opens": slot_number(F.col("started_at"), SECOND),
            "closes": slot_number(F.col("last_failed_at"), SECOND)
            + grace_period // SECOND,
        }
    )
    boundaries = intervals.select(
        *outages.columns,
        F.posexplode(F.array("opens", "closes")).alias("is_end", "second"),
    )
    signed_count = F.when(F.col("is_end") == 1, F.col("earlier")).otherwise(
        -F.col("earlier")
    )
    return (
        boundaries.join(
            _count_successes_before(boundaries.select("second"), requests), "second"
        )
        .groupBy(*outages.columns)
        .agg(F.greatest(F.sum(signed_count), F.lit(0)).alias("stored_successes"))
    )


def collector_reliability(log_lines: DataFrame) -> DataFrame:
    """Compute error counts, probe failures and provider uptime for each log file with at least one record.

    A probe's status lasts until the file's next probe. Its duration is zero if the next probe has an earlier
    timestamp or there is none.
    """
    record_stats = (
        _with_header_fields(log_lines)
        .filter(F.col("logged_at").isNotNull())
        .select(
            "file_id", "line_no", F.col("level").isin(*ERROR_LEVELS).alias("is_error")
        )
        .distinct()
        .groupBy("file_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if("is_error").alias("error_records"),
        )
    )
    probes = checkpoint(_extract_probes(log_lines))
    ordered = _file_sequence(probes, probes)
    failed = F.col("failed")
    duration = F.greatest(
        (F.col("next.logged_at") - F.col("logged_at")).cast("bigint"), F.lit(0)
    )
    probe_stats = (
        ordered.with_next("logged_at")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("probe_count"),
            F.count_if(failed).alias("failed_probes"),
            F.sum(F.when(~failed, duration)).alias("up_seconds"),
            F.sum(F.when(failed, duration)).alias("down_seconds"),
        )
    )
    runs = (
        ordered.runs("failed")
        .filter(failed)
        .groupBy("file_id")
        .agg(F.max("length").alias("longest_failed_run"))
    )
    uptime = F.col("up_seconds")
    downtime = F.col("down_seconds")
    return (
        record_stats.join(probe_stats, "file_id", "left")
        .join(runs, "file_id", "left")
        .select(
            *record_stats.columns,
            "probe_count",
            "failed_probes",
            "longest_failed_run",
            uptime,
            downtime,
        )
        .fillna(0)
        .withColumn("uptime_percent", percent_of(uptime, uptime + downtime))
    )


def _extract_probes(log_lines: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no``, ``logged_at`` and ``failed`` for each health probe."""
    failed = F.col("message").startswith(PROBE_FAILED)
    candidates = log_lines.filter(
        F.col("line").contains(PROBE_FAILED) | F.col("line").contains(PROBE_PASSED)
    )
    return (
        _with_header_fields(candidates)
        .filter(
            F.col("logged_at").isNotNull()
            & (failed | F.col("message").startswith(PROBE_PASSED))
        )
        .select("file_id", "line_no", "logged_at", failed.alias("failed"))
        .distinct()
    )


def _count_successes_before(seconds: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the successes before each ``second`` as ``earlier``. The result may include additional seconds."""
    next_second = slot_number(F.col("request_time"), SECOND) + 1
    successes = (
        successful_requests(requests)
        .dropna()
        .select(next_second.alias("second"), F.lit(1).alias("weight"))
    )
    per_second = checkpoint(
        successes.unionByName(seconds.withColumn("weight", F.lit(0)))
        .groupBy("second")
        .agg(F.sum("weight").alias("weight"))
    )
    return SlicedSequence.of(per_second, ["second"]).with_running(
        earlier=running_sum(F.col("weight"))
    )


def _file_sequence(lines: DataFrame, log_lines: DataFrame) -> SlicedSequence:
    return SlicedSequence.of(
        lines, ["file_id", "line_no"], keys=["file_id"], like=log_lines
    )


def _logged_at() -> Column:
    """Parse the timestamp from ``line``, or return null if it does not start with a valid header."""
    timestamp = F.substring_index("line", SEPARATOR, 1).try_cast("timestamp_ntz")
    return F.when(F.col("line").rlike(_HEADER), timestamp)


def _with_header_fields(lines: DataFrame) -> DataFrame:
    parts = F.split("line", SEPARATOR, 4)
    fields = {
        name: F.get(parts, index)
        for index, name in enumerate(("logger", "level", "message"), 1)
    }
    return lines.withColumns({"logged_at": _logged_at(), **fields})

"""Tests for log parsing and message template extraction. All log lines are synthetic."""

from ratewell.jobs.publishing import publish_service_log
from ratewell.models.templates import log_message_templates
from ratewell.plans import logs as plans
from tests.support import at, collect_rows, run_sql, table


def test_records_errors_and_orphan_lines_are_written_to_separate_tables(spark, path):
    lines = [
        "torn off",
        "2024-01-01 00:00:00 - c - INFO - a - b",
        "2024-01-01 00:01:00 - c - CRITICAL - ",
        "",
        " x",
    ]
    tables = publish_service_log(
        table(spark, "log_lines", [(1, *entry) for entry in enumerate(lines, 1)] * 2),
        path,
    )
    critical_record = (1, 3, at(1), "c", "CRITICAL", "\n\n x", 3)
    assert sorted(collect_rows(tables["records"])) == [
        (1, 2, at(), "c", "INFO", "a - b", 1),
        critical_record,
    ]
    assert collect_rows(tables["error_records"]) == [critical_record]
    assert collect_rows(tables["headless_lines"]) == [(1, 1, "torn off")]


def test_extracted_templates_match_source_patterns(spark):
    messages_by_template = {
        "Kept <*> quotes in <*> ms": [
            f"Kept {n} quotes in {n / 7} ms" for n in range(30)
        ],
        "Reply lacks <*>": [
            f"Reply lacks {code}" for code in ("EUR", "GBP", "JPY", "RUB", "RUB")
        ],
        "No answer from <*> after <*>": [
            f'No answer from db-{n}.invalid\n\tafter {n}s "x y"' for n in range(3)
        ],
        "Fetch failed: <*>": [
            f"Fetch failed: {text}" for text in ("a b c", "узел", "d e f g h", "i j")
        ],
        "Fetch failed: Request timeout": ["Fetch failed: Request timeout"] * 9,
        "API health check passed": ["API health check passed"] * 40,
        "API health check failed": ["API health check failed"] * 2,
        "": [""],
    }
    records = [
        (at(n), "c", "INFO", text)
        for messages in messages_by_template.values()
        for n, text in enumerate(messages)
    ]
    records.append((at(days=30), "c", "ERROR", "Disk is full"))
    schema = "logged_at timestamp_ntz, logger string, level string, message string"
    templates_df = log_message_templates(spark.createDataFrame(records, schema))
    first, *rest = collect_rows(
        templates_df.select("template", "record_count", "is_new")
    )
    assert first == ("Disk is full", 1, True)
    assert sorted(rest) == sorted(
        (template, len(messages), False)
        for template, messages in messages_by_template.items()
    )


def test_every_record_has_one_template(spark, data_dir):
    records = run_sql(plans.PARSE_SERVICE_LOG_SQL, data_dir)[1]
    templates = collect_rows(
        plans.log_message_templates(spark, data_dir).select("record_count", "example")
    )
    assert sum(count for count, _ in templates) == len(records)
    assert {example for _, example in templates} <= {record[5] for record in records}

"""End-to-end tests of the store lifecycle through the CLI."""

import pytest

from ratewell.cli import main
from tests.support import at, make_capture_line, make_rates_body, request, table


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_ingest_report_and_maintenance_commands(spark, run, path, tmp_path):
    captures_dir = tmp_path / "captures"
    captures_dir.mkdir()
    (captures_dir / "1.jsonl").write_text(
        make_capture_line(1, at(), body=make_rates_body(EUR=0.9, CHF=0.88))
    )
    run("init", path)
    assert "|EUR|0.90000000|2024-01-0100:00:00|1|0|2|1|" in run(
        "cycle", captures_dir, path
    )

    # The second line is intentionally invalid JSON.
    (captures_dir / "2.jsonl").write_text(
        make_capture_line(2, at(days=200), body=make_rates_body(EUR=0.99)) + "\nbroken"
    )
    assert "|EUR|0.99000000|2024-07-1900:00:00|2|0|" in run(
        "stream", captures_dir, path, "--once"
    )
    assert "|2|broken|" in run("sql", path, "SELECT line_no, line FROM refused_lines")
    assert "|refused_lines|not_json|1|" in run("refused", path)
    assert "|EUR|0.99000000|0.90000000|10.0000|" in run(
        "query", "rate_change", path, "--save", tmp_path / "saved"
    )
    assert "|Last7days|2|1|0|50.00|" in run(
        "query", "recent_activity", path, "--as-of", "2024-07-20"
    )

    run("backfill", captures_dir, path, "CHF")
    run("compact", path, "--drop-copies")
    assert "|CHF|0.88000000|" in run("stats", path)
    assert "|latest_rates|2|" in run("publish", f"store:{path}", tmp_path / "reports")
    assert "|latest_rates|2|" in run(
        "query", "publish_reports", path
    ) and "|CHF|" in run("query", "scan_tables", path)
    run("sync", f"store:{path}", tmp_path / "copy")
    assert (
        run("between", tmp_path / "copy", "2024-07-19", "2024-07-20").count("|EUR|")
        == 1
    )
    assert "/snapshots/" in run("snapshots", f"store:{path}", tmp_path / "csv")
    assert len(run("export", f"store:{path}", tmp_path / "export").split()) == 2

    run("expire", path, tmp_path / "archive", "--as-of", "2024-07-20")
    assert "|responses|2024-01-01|2|" in run(
        "load", f"store:{tmp_path}/archive", tmp_path / "restored"
    )
    table(spark, "request_deletes", [(4, None)]).write.parquet(str(tmp_path / "ids"))
    assert "|EUR|0.99000000|" in run("lookup", tmp_path / "ids", path)
    run("delete", tmp_path / "ids", path)
    assert "/responses/" in run("unused", path) and "/responses/" not in run(
        "locate", path
    )


def test_append_and_logs_commands(spark, run, path, tmp_path):
    table(spark, "staged_requests", [(1, *request(1, at()))]).write.parquet(
        f"{tmp_path}/staged_requests.parquet"
    )
    table(spark, "staged_rates", [(1, 1, 1, "EURO", 1.0, at())]).write.parquet(
        f"{tmp_path}/staged_rates.parquet"
    )
    assert run("append", tmp_path, path).split() == [
        "Accepted1requests.",
        "Accepted0rates.",
    ]

    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "run.log").write_text(
        "2024-01-01 00:00:00 - collector - ERROR - made up for the test\n"
    )
    assert "/error_records/" in run("logs", tmp_path / "logs", tmp_path / "parsed")

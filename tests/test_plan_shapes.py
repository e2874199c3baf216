"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from ratewell import plans
from ratewell.session import session_options
from ratewell.sources.store import Store


@pytest.fixture
def final_plan(spark, awkward_dir, capsys):
    """Provide a function that runs a query with auto-broadcast joins disabled and returns its final plan."""

    def explain(name: str) -> str:
        options = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with session_options(spark, options):
            result_df = plans.catalog()[name](spark, awkward_dir)
            result_df.collect()
            result_df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return explain


@pytest.fixture
def all_steps(spark, final_plan, monkeypatch):
    """Like ``final_plan``, but prepend the plans of intermediate checkpoints and ``Store.replace`` writes."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    replace = Store.replace
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    monkeypatch.setattr(
        Store,
        "replace",
        lambda store, table, df: df.explain() or replace(store, table, df),
    )
    return final_plan


def find_file_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan parquet .*/{table}\.parquet.*", plan)


@pytest.mark.parametrize(
    "name",
    [
        "convert_amounts_asof",
    ],
)
def test_rows_and_aggregates_reuse_one_shuffle(final_plan, name):
    plan = final_plan(name)
    assert len(find_file_scans(plan, "responses")) == 1 and "ReusedExchange" in plan
    assert "Cartesian" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    ("name", "parses"),
    [
        ("extract_rates", 4),
        ("missing_currencies", 4),
        ("payload_schema_drift", 1),
        ("payload_currency_catalog", 2),
    ],
)
def test_json_parsing_is_not_repeated(final_plan, name, parses):
    plan = final_plan(name)
    assert 1 <= plan.count("from_json") <= parses and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["read_polls", "request_log", "rate_rows"])
def test_parsed_results_are_materialized_before_reuse(final_plan, name):
    assert "from_json" not in final_plan(name)


def test_requests_with_and_without_rates_share_one_scan(final_plan):
    assert len(find_file_scans(final_plan("request_rate_history"), "requests")) == 1


def test_latest_request_ids_are_computed_once_and_pushed_down_to_rates_scan(final_plan):
    plan = final_plan("recent_request_history")
    (rates_scan,) = find_file_scans(plan, "responses")
    assert "In(request_id, [" in rates_scan and not find_file_scans(plan, "requests")


def test_scans_use_predicate_pushdown_and_column_pruning(final_plan):
    (trends_scan,) = find_file_scans(final_plan("daily_rate_trends"), "requests")
    assert "EqualTo(status,success)" in trends_scan and trends_scan.endswith(
        "struct<id:bigint,status:string>"
    )
    (activity_scan,) = find_file_scans(final_plan("recent_activity"), "requests")
    assert "GreaterThanOrEqual(timestamp,2024-01-24" in activity_scan


@pytest.mark.parametrize("name", ["latest_rates", "rate_change"])
def test_latest_rates_apply_window_group_limit_before_shuffle(final_plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "currency_blocs",
        "latest_rates",
        "max_drawdown",
        "rate_change",
        "rate_comparison",
        "return_correlations",
        "rolling_return_volatility",
        "top_daily_movers",
        "upsert_latest_rates",
        "publish_reports",
    ],
)
def test_no_full_sort_by_currency_after_semi_join(all_steps, name):
    plan_text = all_steps(name)
    assert "LeftSemi" in plan_text
    assert not re.search(
        r"Sort \[currency_code.*\n(.*(Project|Filter) .*\n)*.*Join .*LeftSemi",
        plan_text,
    )


@pytest.mark.parametrize(
    "name",
    [
        "max_drawdown",
        "rate_change",
        "rate_comparison",
        "return_correlations",
        "rolling_return_volatility",
        "top_daily_movers",
        "upsert_latest_rates",
    ],
)
def test_rate_semi_joins_use_shuffled_hash_join(spark, all_steps, name):
    with session_options(spark, {"spark.ratewell.taskRows": "10"}):
        join_strategies = re.findall(r"(\w+Join)\b.* LeftSemi", all_steps(name))
    assert set(join_strategies) == {"ShuffledHashJoin"}


def test_report_sort_merge_join_partitions_scale_with_row_count(
    spark, awkward_dir, all_steps
):
    rate_count = spark.read.parquet(f"{awkward_dir}/responses.parquet").count()
    with session_options(spark, {"spark.ratewell.taskRows": str(rate_count // 40)}):
        plan_text = all_steps("publish_reports")
    partition_counts = re.findall(
        r"hashpartitioning\((?:request_)?id#\w+, (\d+)\), REPARTITION", plan_text
    )
    assert re.findall(r"SortMergeJoin .*\], (\w+)", plan_text) == ["LeftOuter"] * 2
    assert len(partition_counts) == 4 and min(map(int, partition_counts)) > 40


def test_key_violations_partitions_scale_with_row_count(spark, awkward_dir, final_plan):
    rate_count = spark.read.parquet(f"{awkward_dir}/responses.parquet").count()
    with session_options(spark, {"spark.ratewell.taskRows": str(rate_count // 40)}):
        partition_counts = re.findall(
            r"hashpartitioning\(key_value#\w+, (\d+)\), REPARTITION",
            final_plan("key_violations"),
        )
    assert len(partition_counts) >= 3 and min(map(int, partition_counts)) > 40

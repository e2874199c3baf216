"""Pipeline tests on a synthetic corpus that exercises every stage."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from ratewell.llm import queries
from ratewell.llm.__main__ import main
from ratewell.llm.frames import materialize
from ratewell.session import session_options
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

ALPHABET = "abcdefg"
LEAKED_TEXT = generate_text(20, "leak", letters=ALPHABET)


def tables(spark, data_dir, rows):
    with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, LEAKED_TEXT)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    texts = [generate_text(100, n, letters=ALPHABET) for n in range(104)]
    rows = [
        (n, texts[n], "aa", "hot" if n < 50 else f"site{n % 5}") for n in range(100)
    ]
    rows += [
        (None, texts[100], None, None),
        (101, generate_text(100_000, "long", letters=ALPHABET), None, None),
    ]
    rows += [
        (200, None, "aa", "hot"),
        (201, "", "aa", "hot"),
        (202, generate_text(99, 1, letters="абвгд"), None, "hot"),
    ]
    rows += [
        rows[60],
        (300, texts[0], "aa", "hot"),
        (301, f"{texts[1]} abc", "aa", "hot"),
    ]
    rows += [(400, f"{texts[103]} {LEAKED_TEXT}", "aa", "hot")]
    data_dir = tables(spark, tmp_path, rows)
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = Counter(collect_rows(docs)), materialize(
            stage(spark, docs, data_dir)
        )
        assert (after := Counter(collect_rows(docs))) <= before
        removed_ids.append(sorted(row[0] for row in (before - after).elements()))
    assert removed_ids[:3] == [[200, 201, 202], [60, 300, 301], [400]]
    assert len(removed_ids[3]) == 30 and max(removed_ids[3]) < 50

    result = corpus_pipeline.run(spark, data_dir)
    assert Counter(collect_rows(result.drop("shard", "slot"))) == Counter(
        collect_rows(docs.drop("shard", "slot"))
    )
    assert sorted(collect_rows(result["shard", "slot"])) == [
        (shard, slot) for shard in range(24) for slot in range(3)
    ]


def test_text_larger_than_arrow_batch_is_not_truncated(spark, tmp_path):
    data_dir = tables(
        spark,
        tmp_path,
        [(1, f"{'x' * 3_000_000} {LEAKED_TEXT}"), (2, "x" * 3_000_000), (3, "clean")],
    )
    clean_docs = corpus_pipeline.remove_benchmark_leaks(
        spark, queries.read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert spark.conf.get(corpus_pipeline.ARROW_MAX_BYTES_CONF) == "2m"
    assert sorted(collect_rows(clean_docs.selectExpr("doc_id", "length(text)"))) == [
        (2, 3_000_000),
        (3, 5),
    ]


def test_preserves_session_arrow_batch_size(spark):
    with session_options(spark, {corpus_pipeline.ARROW_MAX_BYTES_CONF: "16m"}):
        corpus_pipeline.limit_arrow_batch_size(spark)
        assert spark.conf.get(corpus_pipeline.ARROW_MAX_BYTES_CONF) == "16m"


def test_handles_empty_corpus(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, tables(spark, tmp_path, []))) == []


def test_cli_runs_query_and_writes_result(spark, tmp_path, path):
    main(
        [
            "benchmark_contamination",
            tables(spark, tmp_path, [(1, LEAKED_TEXT), (2, "clean")]),
            path,
        ]
    )
    assert sorted(collect_rows(spark.read.parquet(path)["doc_id", "contaminated"])) == [
        (1, True),
        (2, False),
    ]


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.shard_assignment, queries.document_licenses]
)
def test_query_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )

"""Test text file reads, bulk sources and scratch folders."""

import gzip
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader

from ratewell.session import session_options
from ratewell.sources import external, scratch
from ratewell.sources.text import read_lines
from tests.support import assert_same_rows, at, request, response, collect_rows, table


def test_lines_are_numbered_across_splits_and_compressed_files(spark, tmp_path):
    lines = ["" if n % 7 == 0 else f"line {n}" for n in range(1, 400)]
    (tmp_path / "a.log").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        rows = sorted(collect_rows(read_lines(spark, str(tmp_path))))
    assert [row[1:] for row in rows] == [*enumerate(lines, 1), (1, "one"), (2, "two")]
    assert rows[0][0].endswith("a.log") and rows[-1][0].endswith("b.log.gz")


@pytest.mark.parametrize(
    ("setting", "source"),
    [
        ("s3a://bucket/history", external.FolderSource("s3a://bucket/history")),
        ("store:hdfs:///rates", external.StoreSource("hdfs:///rates")),
        ("catalog:fx", external.CatalogSource("fx")),
        (
            "jdbc:postgresql://db.invalid/fx",
            external.JdbcSource("jdbc:postgresql://db.invalid/fx"),
        ),
    ],
)
def test_parses_source_from_setting(setting, source):
    assert external.parse_source(setting) == source


def test_catalog_tables_are_cast_to_declared_schema(spark):
    requests = table(spark, "requests", [request(1, at())])
    responses = table(spark, "responses", [response(1, 1, "EUR", "0.5", at())])
    requests.withColumn("id", requests.id.cast("int")).createOrReplaceGlobalTempView(
        "requests"
    )
    nonconforming_df = responses.selectExpr(
        "double(rate) AS rate", "* EXCEPT (rate)", "1 AS extra"
    )
    nonconforming_df.createOrReplaceGlobalTempView("responses")
    for loaded_df, expected_df in zip(
        external.load_source(spark, external.CatalogSource("global_temp")),
        (requests, responses),
    ):
        assert loaded_df.dtypes == expected_df.dtypes and collect_rows(
            loaded_df
        ) == collect_rows(expected_df)


def test_jdbc_reads_are_partitioned_evenly_with_skewed_ids(spark, monkeypatch):
    ids = [*range(1, 91), *range(10**12, 10**12 + 10)]
    table(spark, "requests", [request(n, at()) for n in ids]).createOrReplaceTempView(
        "requests"
    )
    table(spark, "responses", []).createOrReplaceTempView("responses")
    partition_sizes = {}

    # Simulate the database with Spark SQL.
    def fake_jdbc(reader, url, name, predicates=("true",), properties=None):
        partitions = [
            spark.sql(f"SELECT * FROM {name} WHERE {predicate}")
            for predicate in predicates
        ]
        partition_sizes[name] = [partition.count() for partition in partitions]
        return spark.sql(
            " UNION ALL ".join(
                f"SELECT * FROM {name} WHERE {predicate}" for predicate in predicates
            )
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    requests, responses = external.load_source(
        spark, external.JdbcSource("jdbc:none", connections=4), stable=True
    )
    assert_same_rows(collect_rows(requests), [request(n, at()) for n in ids])
    assert partition_sizes["requests"] == [25] * 4 and responses.isEmpty()


@pytest.mark.parametrize("source", [external.FolderSource, external.StoreSource])
def test_loading_missing_source_raises(spark, path, source):
    with pytest.raises((AnalysisException, FileNotFoundError)):
        external.load_source(spark, source(path))


def test_scratch_folders_are_created_in_configured_checkpoint_dir(spark, tmp_path):
    with session_options(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_options(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            folders = {scratch.create_scratch_folder(spark, "work") for _ in range(2)}
    assert (
        folders == {f"file:{folder}" for folder in tmp_path.iterdir()}
        and len(folders) == 2
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "work"
        )

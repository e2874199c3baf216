"""Build shuffled training shards from raw documents using the ``ratewell.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is written as
Parquet to the shared checkpoint directory and read back as the next stage's ``docs``, so losing an executor recomputes
at most part of one stage. Every stage except the last returns a subset of its input rows unchanged, including any
extra columns. Empty input produces empty output.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewell.llm.decontamination import drop_contaminated
from ratewell.llm.frames import materialize, pack_rows, unpack_rows
from ratewell.llm.language import filter_identified_languages, learn_prototypes
from ratewell.llm.mixing import balance_sources
from ratewell.llm.near_duplicates import drop_near_duplicates
from ratewell.llm.queries import SHARDS, read_corpus_table
from ratewell.llm.sharding import shuffle_into_shards, write_shards
from ratewell.session import build_session

ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 2 MB, unless the session already configures a limit.

    Each batch is held in several off-heap copies, and executors retain the buffers of their largest batch. A text
    over the limit is still sent whole. The setting is not restored because the caller executes the stage's plan later.
    """
    if spark.conf.get(ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_MAX_BYTES_CONF, "2m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language prototypes from the labelled rows and drop documents that match none of them.

    Null texts and texts without letters are dropped. A null ``lang`` alone does not exclude a row, but if no row is
    labelled, there are no prototypes and every row is dropped.
    """
    limit_arrow_batch_size(spark)
    return filter_identified_languages(docs, learn_prototypes(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest id per near-duplicate cluster. Rows with a null text or id are kept."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table by 5% or more. Null and empty texts are kept."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Select rows by fair scheduling across sources, capping each source at 20% of the input.

    With fewer than five sources, the cap is an equal share. Null counts as a source, and duplicates count separately.
    """
    scheduled = balance_sources(
        pack_rows(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    )
    return unpack_rows(scheduled.filter("in_mix"))


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` to every row, overwriting any existing columns with those names."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the remaining rows with their shard and slot."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and shard a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()

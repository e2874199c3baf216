"""Synthetic data generators and assertion helpers for the corpus tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that collide with those the operators use, or that need special handling in any query plan.
CONFLICTING_COLUMNS = """row found matched key id draw rank slice before count part place cuts spans items block turn offset
    weight period slot shard score lang_pred clauses n_words contaminated in_mix class_id size seed a.b""".split()


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_rows_preserved(
    result_df: DataFrame, input_df: DataFrame, *ignored_columns: str
) -> None:
    """Assert that the result has unique column names and exactly the input rows.

    Rows are compared on all input columns except ``ignored_columns``.
    """
    compared_columns = [
        f"`{name}`" for name in input_df.columns if name not in ignored_columns
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(collect_rows(result_df.select(compared_columns))) == Counter(
        collect_rows(input_df.select(compared_columns))
    )


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_rows(result_df), expected.fetchall())


def generate_words(
    count: int, seed: object, letters: str = "abcdefghijklmnopqrstuvwxyzäé"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(5, 8))) for _ in range(count)]


def generate_text(count: int, seed: object, **options: str) -> str:
    return " ".join(generate_words(count, seed, **options))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())

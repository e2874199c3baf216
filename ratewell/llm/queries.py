"""Predefined corpus queries of the form ``query(spark, data_dir)`` over a directory of ``<table>.parquet`` inputs.

A ``*_SQL`` constant next to a query is its DuckDB equivalent; the tests compare their results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewell.llm.decontamination import find_benchmark_overlap
from ratewell.llm.language import identify_languages, learn_prototypes
from ratewell.llm.licenses import scan_licenses
from ratewell.llm.mixing import balance_sources
from ratewell.llm.near_duplicates import near_duplicate_classes
from ratewell.llm.passages import find_repeated_passages
from ratewell.llm.search import quantize, top_inner_products
from ratewell.llm.sharding import shuffle_into_shards
from ratewell.llm.toxicity import learn_toxicity, score_toxicity
from ratewell.sources.tables import spread

SHARDS = 24
TOXIC_FROM = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on the 80% that are not ``held_out``."""
    docs = spread(read_corpus_table(spark, data_dir, "documents"))
    held_out = _assign_fold(5) == 0
    predictions = identify_languages(
        docs.select("doc_id", "text"), learn_prototypes(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in an even interleaving of the sources that down-weights dominant ones."""
    return balance_sources(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents uniformly into 24 shards and return each one's shard, slot, size and checksum.

    ``size`` is the text length in bytes plus 8 for the id. The sharding strategy (``law``) is equal row counts, which
    makes no guarantee about ``grown_shard``, the assignment after adding one more shard, so that column is null.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses that make up a whole document or are declared in a standalone paragraph or line."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches for each vector whose id is divisible by 50, with components quantized to 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document that match 13-grams of benchmark items, and hash the matched item ids."""
    docs = spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_benchmark_overlap(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = r"""coalesce(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS stretch
    FROM items WHERE width > 0),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
        AS words
    FROM placed),
stretches AS (
    SELECT doc_id, place, words[1:width] AS stretch FROM ahead, (SELECT DISTINCT width FROM windows)
    WHERE len(words) >= width),
hit AS (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM stretches JOIN windows USING (stretch)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS hits, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS ids
    FROM hit GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its cluster of exact and near duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of at least 50 words that are repeated from an earlier document, with their source locations."""
    return find_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, training on the 75% of labels that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _assign_fold(4) == 2
    model = learn_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    scored = score_toxicity(spread(docs), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds

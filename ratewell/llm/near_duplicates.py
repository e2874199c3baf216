"""Near-duplicate detection using weighted MinHash signatures, LSH banding and exact verification.

Shingles are weighted in two ways. TF-IDF finds duplicates that differ in boilerplate, but the more copies a text has,
the lower its shingle weights are relative to an edit. Plain term frequency gives a corpus-independent similarity.

Documents that match in a band share an LSH bucket. A skewed bucket can hold much of the corpus, so its pairs are
never enumerated. The first pass compares every member with the bucket's representative (the *hub*), which links most
of them. The second compares only members outside the bucket's largest class with the rest, in tiles of bounded size.
The resulting classes are the same as with all-pairs verification in every bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewell.llm.frames import (
    materialize,
    deduplicate_by_id,
    join_summary,
    exclude_ids,
)
from ratewell.llm.shingle_weights import KEY, WEIGHT, WEIGHTINGS, shingle_vectors
from ratewell.llm.weighted_minhash import weighted_samples
from ratewell.llm.words import mix64
from ratewell.operators.graph import connected_components

# Tolerance for the similarity threshold, since weights are stored in single precision.
_ROUNDING = 1e-7
# Tile cost is quadratic in row count, so limit strips to about this many rows even for very short texts.
_STRIP_ROWS = 128


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_samples: int = 5,
    tile_shingles: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the class) and ``is_duplicate`` for each document.

    Two texts are linked if the weighted Jaccard similarity of their shingle vectors is at least ``threshold`` under
    TF-IDF or term frequency weighting. Classes are the connected components. Case and punctuation are ignored. With
    the default bands, the LSH false negative rate is 1 in 20,000 at the threshold and one in billions at 0.9.

    A text shorter than ``shingle_words`` forms a single shingle. Texts without words, such as empty strings, match only
    if identical, and null text never matches. Rows are deduplicated by id, keeping the maximum text. Rows with a null
    id are dropped, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is above 0 and at most 1.")
    threshold -= _ROUNDING
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    vectors = shingle_vectors(
        texts.filter("text IS NOT NULL"), shingle_words, threshold
    )
    # Treat documents with identical vectors as exact duplicates; only the smallest id is sampled and compared.
    digest = F.when(
        F.col("private") == 0, F.unhex(F.sha2(F.concat("keys", "weights"), 256))
    )
    vectors = materialize(vectors.withColumn("digest", digest))
    canonical_ids = vectors.groupBy("digest").agg(F.min("doc_id").alias("original"))
    exact_duplicates = join_summary(vectors, canonical_ids, "digest").select(
        "doc_id", "original"
    )
    exact_duplicates = materialize(exact_duplicates.filter("doc_id != original"))
    members = _bucket_members(
        _compute_lsh_buckets(
            exclude_ids(vectors, exact_duplicates), bands, band_samples
        ),
        threshold,
    )

    def find_components(rows: DataFrame) -> DataFrame:
        edges = materialize(_verify_candidates(rows, vectors, threshold, tile_shingles))
        return (
            edges.toDF("node", "component")
            if edges.isEmpty()
            else materialize(connected_components(edges))
        )

    hub_components = find_components(_hub_candidate_groups(members))
    cross_class_components = find_components(
        _cross_class_candidate_groups(
            _remap_class_ids(members, "doc_id", hub_components)
        )
    )
    classes = _remap_class_ids(texts.select("doc_id"), "doc_id", exact_duplicates)
    classes = _remap_class_ids(
        _remap_class_ids(classes, "class_id", hub_components),
        "class_id",
        cross_class_components,
    )
    return classes.select(
        "doc_id",
        "class_id",
        (F.col("doc_id") != F.col("class_id")).alias("is_duplicate"),
    )


def drop_near_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Return the unchanged row with the smallest id in each near-duplicate class.

    ``options`` are passed to :func:`near_duplicate_classes`. Rows are deduplicated by id first. Rows with a null id
    cannot be identified, so all of them are kept.
    """
    deduplicated = deduplicate_by_id(docs)
    duplicates = near_duplicate_classes(deduplicated, **options).filter("is_duplicate")
    return exclude_ids(deduplicated, duplicates).union(docs.filter("doc_id IS NULL"))


def _compute_lsh_buckets(
    vectors: DataFrame, bands: int, band_samples: int
) -> DataFrame:
    """Return each vector's LSH ``buckets`` across all weightings, with its ``size`` and weight totals."""
    total_cols = [
        f"{prefix}{suffix}" for prefix in WEIGHTINGS for suffix in ("shared", "private")
    ]

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_indices = np.arange(bands * band_samples, dtype=np.uint64)
        for batch in batches:
            # Collapse a document's private shingles into a single feature unique to that document.
            private_keys = mix64(batch["doc_id"].to_numpy().view(np.uint64))
            private_weights = np.column_stack(
                [batch[f"{prefix}private"].to_numpy() for prefix in WEIGHTINGS]
            )
            buckets = []
            for row_idx, private in enumerate(private_weights):
                keys = np.append(
                    np.frombuffer(batch["keys"][row_idx].as_buffer(), KEY),
                    private_keys[row_idx],
                )
                shared = [
                    np.frombuffer(
                        batch[f"{prefix}weights"][row_idx].as_buffer(), WEIGHT
                    )
                    for prefix in WEIGHTINGS
                ]
                weights = np.column_stack([shared, private])
                signatures = weighted_samples(
                    keys[weights[0] > 0],
                    weights.compress(weights[0] > 0, 1),
                    len(sample_indices),
                )
                buckets.append(
                    np.unique(
                        mix64(signatures + sample_indices)
                        .reshape(-1, band_samples)
                        .sum(1)
                    ).view(np.int64)
                )
            buckets = pa.array(buckets, pa.list_(pa.int64()))
            sizes = pa.array(
                pc.binary_length(batch["keys"]).to_numpy() // KEY.itemsize, pa.int64()
            )
            yield batch.select(["doc_id", *total_cols]).append_column(
                "size", sizes
            ).append_column("buckets", buckets)

    schema = ", ".join(
        [
            "doc_id long",
            *(f"{name} double" for name in total_cols),
            "size long, buckets array<long>",
        ]
    )
    return materialize(vectors.drop("digest").mapInArrow(assign_buckets, schema))


def _bucket_members(doc_buckets: DataFrame, threshold: float) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``size`` and ``hub`` for non-hub members that could match within their bucket.

    The hub is the member with the lowest private weight. Pruning uses two bounds: a member's shared weight is an upper
    bound on any intersection, and its total weight plus the bucket's minimum private weight is a lower bound on any
    union.
    """
    members = doc_buckets.withColumn("bucket", F.explode("buckets"))
    hub = F.min(F.struct("private", "doc_id", "size")).alias("hub")
    min_private_weights = [
        F.min(f"{prefix}private").alias(f"{prefix}least") for prefix in WEIGHTINGS
    ]
    hubs = (
        members.groupBy("bucket")
        .agg(hub, *min_private_weights, F.count("*").alias("members"))
        .filter("members > 1")
    )
    can_reach_threshold = [
        F.col(f"{prefix}shared")
        >= threshold * F.expr(f"{prefix}shared + {prefix}private + {prefix}least")
        for prefix in WEIGHTINGS
    ]
    return materialize(
        join_summary(members, hubs, "bucket")
        .filter(
            F.greatest(*can_reach_threshold) & (F.col("doc_id") != F.col("hub.doc_id"))
        )
        .select("bucket", "doc_id", "size", "hub")
    )


def _hub_candidate_groups(members: DataFrame) -> DataFrame:
    """Build one candidate group per hub, combining all of its buckets."""
    stack_expr = "stack(2, doc_id, size, false, hub.doc_id, hub.size, true) AS (doc_id, size, is_probe)"
    return (
        members.selectExpr("hub.doc_id AS group", stack_expr)
        .distinct()
        .withColumn("class_id", F.col("doc_id"))
    )


def _cross_class_candidate_groups(members: DataFrame) -> DataFrame:
    """Build one candidate group per bucket that still contains multiple classes."""
    multi_class_buckets = (
        members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "class_id"))["class_id"].alias("largest"),
            F.count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    return join_summary(members, multi_class_buckets, "bucket").selectExpr(
        "bucket AS group",
        "doc_id",
        "size",
        "class_id != largest AS is_probe",
        "class_id",
    )


def _verify_candidates(
    rows: DataFrame, vectors: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Compare each probe in ``rows`` with every row in its ``group`` and return edges between matching classes.

    A group's probes are hash-partitioned into strips of about ``tile_shingles`` shingles, as is its full set of rows.
    Each pair of strips forms a tile, for which a task emits only the edges needed to preserve connectivity.
    """
    rows = materialize(
        rows.withColumn("size", F.greatest("size", F.lit(tile_shingles // _STRIP_ROWS)))
    )
    strip_counts = rows.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("is_probe"), F.col("size"))) / tile_shingles).alias(
            "across"
        ),
        F.ceil(F.sum("size") / tile_shingles).alias("down"),
    )
    tiles_expr = """array_union(
        transform(sequence(0, across - 1), i -> named_struct('i', i, 'j', own_j)),
        filter(transform(sequence(0, down - 1), j -> named_struct('i', own_i, 'j', j)), tile -> is_probe))"""
    return (
        join_summary(rows, strip_counts, "group")
        .selectExpr(
            "*",
            "pmod(xxhash64(doc_id), across) AS own_i",
            "pmod(xxhash64(doc_id), down) AS own_j",
        )
        .selectExpr("*", f"inline({tiles_expr})")
        .selectExpr(
            "group",
            "i",
            "j",
            "doc_id",
            "class_id",
            "is_probe AND i = own_i AS is_probe",
        )
        .join(vectors.drop("digest"), "doc_id")
        .groupBy("group", "i", "j")
        .applyInArrow(
            lambda tile: _links_in_tile(tile, threshold), "one long, other long"
        )
    )


def _links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    _, feature_ids = np.unique(
        np.frombuffer(b"".join(tile["keys"].to_pylist()), KEY), return_inverse=True
    )
    weight_buffers = [
        b"".join(tile[f"{prefix}weights"].to_pylist()) for prefix in WEIGHTINGS
    ]
    weights = np.array(
        [np.frombuffer(buffer, WEIGHT) for buffer in weight_buffers], float
    )
    offsets = np.append(
        0, np.cumsum(pc.binary_length(tile["keys"]).to_numpy() // KEY.itemsize)
    )
    totals = np.array(
        [
            pc.add(tile[f"{prefix}shared"], tile[f"{prefix}private"]).to_numpy()
            for prefix in WEIGHTINGS
        ]
    )
    class_ids = tile["class_id"].to_numpy().copy()
    probe_weights = np.zeros(weights.shape)
    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights[:, feature_ids[probe_slice]] = weights[:, probe_slice]
        intersection = np.add.reduceat(
            np.minimum(probe_weights.take(feature_ids, 1), weights), offsets[:-1], 1
        )
        probe_weights[:, feature_ids[probe_slice]] = 0
        is_similar = (
            intersection >= threshold * (totals + totals[:, [probe]] - intersection)
        ).any(0)
        matched_classes = np.unique(
            class_ids[is_similar & (class_ids != class_ids[probe])]
        )
        edges += [
            (class_ids[probe], matched_class) for matched_class in matched_classes
        ]
        class_ids[np.isin(class_ids, matched_classes)] = class_ids[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])


def _remap_class_ids(rows: DataFrame, start: str, id_mapping: DataFrame) -> DataFrame:
    """Set ``class_id`` by looking up column ``start`` in the two-column ``id_mapping``; unmatched ids pass through."""
    joined = rows.join(id_mapping.toDF(start, "moved"), start, "left")
    return joined.withColumn("class_id", F.coalesce("moved", start)).drop("moved")

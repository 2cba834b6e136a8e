"""Near-duplicate detection using SimHash fingerprints, joined on Golay-code keys.

Fingerprints are deduplicated before any comparison. Distinct fingerprints are bucketed by their
locality-sensitive keys (see `golay`), and Hamming distances are verified within each bucket. A
bucket emits at most one edge per member, which gives the same connected components as emitting
all matching pairs. No match is missed, and bucket and group sizes are not capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonpanel.llm.components import connected_components
from carbonpanel.llm.golay import MAX_DISTANCE, GolayKeys, bit_masks
from carbonpanel.llm.tasks import Words, make_row_udf
from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.operators.lookups import join_salted
from carbonpanel.storage.scratch import ScratchScope, materialize

SHINGLE_WORDS = 4
SHINGLE_BATCH_SIZE = 2**15
# Approximate bucket size at which pairwise comparison costs more than `_generate_hamming_ball_keys`.
HOT_BUCKET_THRESHOLD = 16_384
HOT_BUCKET_SAMPLE_SIZE = 64


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits that are set in over half of its shingle hashes.

    Shingles are ASCII-lowercased word n-grams, duplicates included, hashed with XXH64. A text
    shorter than `shingle_words` is a single shingle. A text that is null or has no words has
    fingerprint 0.
    """
    return make_row_udf(partial(_simhash, shingle_words), "long")(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return only `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. `is_first` flags the rows with
    that id, using the smallest text hash as a tiebreaker. Rows that share an id are grouped by
    their own texts. Null ids sort last, so `component_id` is null only if all ids in the component
    are null. Texts without words all have fingerprint 0 and therefore form one group.
    """
    with ScratchScope() as scope:
        fingerprints = scope.keep(
            documents.select(
                "doc_id",
                F.xxhash64("text").alias("text_hash"),
                simhash(F.col("text"), shingle_words).alias("fingerprint"),
            )
        )
        sort_key = F.struct(
            F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash"
        )
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), F.count("*").alias("documents")
            )
        )
        edges = find_near_duplicate_edges(
            distinct_fingerprints, max_distance, hot_bucket_threshold
        )
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
        members = materialize(
            distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
                "root", F.coalesce("root", "fingerprint")
            )
        )
        groups = materialize(
            members.groupBy("root").agg(
                F.min("first").alias("first"), F.count("*").alias("prints")
            )
        )
        representatives = scope.keep(
            join_salted(members, groups, ["root"], "prints").drop("root")
        )
    return join_salted(
        fingerprints, representatives, ["fingerprint"], "documents"
    ).select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group from `group_near_duplicates`, unchanged.

    If several rows share that id and text, the remaining columns break the tie.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    representatives = groups.filter("is_first").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    keyed = documents.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
        F.struct("*").alias("row"),
    )
    # Spark also applies this top-1 filter before the shuffle, and the join reuses the partitioning.
    key_window = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = keyed.withColumn("copy", F.row_number().over(key_window)).filter(
        "copy = 1"
    )
    return deduplicated.join(representatives.distinct(), "key").select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges (node, other) that connect distinct fingerprints as all matching pairs would.

    A large group of near duplicates creates hot buckets. Their members are rekeyed with
    `_generate_hamming_ball_keys`, so neither task memory nor the work per fingerprint grows with
    the group size.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys are exact for distances from 0 to {MAX_DISTANCE}")
    fingerprints = fingerprints.select("fingerprint")
    keyed = _generate_golay_keys(fingerprints)
    hot_keys = broadcast_if_small(_find_hot_keys(fingerprints, hot_bucket_threshold))
    if not hot_keys.isEmpty():
        members = (
            keyed.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
        )
        keyed = keyed.join(hot_keys, "key", "left_anti").union(
            _generate_hamming_ball_keys(members, max_distance)
        )
    return (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_verify_buckets, max_distance), "node long, other long")
    )


def _simhash(shingle_words: int, text: bytes | None) -> int:
    words = Words(text and text.lower())
    shingle_length = min(shingle_words, words.count)
    n_shingles = words.count - shingle_length + 1 if words.count else 0
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        starts = np.arange(offset, min(offset + SHINGLE_BATCH_SIZE, n_shingles))
        bits = np.unpackbits(
            words.hashes(starts, starts + shingle_length).view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _repartition_for_fanout(fingerprints: DataFrame) -> DataFrame:
    """Repartition so that tasks are sized for the key fan-out, not for the 8-byte input rows."""
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return fingerprints.repartition(num_partitions, "fingerprint")


def _generate_golay_keys(fingerprints: DataFrame) -> DataFrame:
    golay = GolayKeys()

    def expand_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*golay.keys(batch[0].to_numpy())], ["key", "fingerprint"]
            )

    return _repartition_for_fanout(fingerprints).mapInArrow(
        expand_keys, "key long, fingerprint long"
    )


def _find_hot_keys(fingerprints: DataFrame, hot_bucket_threshold: int) -> DataFrame:
    """Return the keys with at least `hot_bucket_threshold` members, as estimated from a sample.

    A bucket three times that size is missed with probability below 1e-26. A miss only affects
    performance.
    """
    stride = max(1, hot_bucket_threshold // HOT_BUCKET_SAMPLE_SIZE)
    sample = fingerprints.filter(F.pmod(F.xxhash64("fingerprint"), stride) == 0)
    key_counts = _generate_golay_keys(sample).groupBy("key").count()
    return key_counts.filter(F.col("count") * stride >= hot_bucket_threshold).select(
        "key"
    )


def _generate_hamming_ball_keys(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Key each fingerprint by every value within a Hamming radius of ceil(`max_distance` / 2).

    Matching fingerprints always share a key. There are at most 2,081 keys per fingerprint, and
    therefore at most 2,081 members per key.
    """
    masks = ", ".join(
        f"{mask}L" for mask in bit_masks(64, (max_distance + 1) // 2).tolist()
    )
    exploded = _repartition_for_fanout(fingerprints).selectExpr(
        "*", f"explode(array({masks})) AS mask"
    )
    return exploded.selectExpr("fingerprint ^ mask AS key", "fingerprint")


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify buckets sorted by key, buffering each batch's last bucket as it may be incomplete."""
    pending = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _build_spanning_edges(*complete, max_distance)
    yield _build_spanning_edges(*pending, max_distance)


def _build_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Connect each fingerprint to the smallest in its connected component within these buckets."""
    has_next = np.append(keys[1:] == keys[:-1], False)[: len(keys)]
    has_shared_key = has_next | np.roll(has_next, 1)
    keys = keys[has_shared_key]
    fingerprints = fingerprints[has_shared_key]
    remaining_in_bucket = (
        np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1
    )
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(nodes))

    rows = np.arange(len(keys))
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        _union_sets(roots, node_indices[matches], node_indices[matches + offset])
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        [nodes[is_non_root], nodes[roots][is_non_root]], ["node", "other"]
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. `roots` maps elements to their set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents

"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

The bit masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): for any two fingerprints
within the Hamming radius, at least one mask excludes all their differing bits, so no pair is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmatch.llm.arrays import iter_bucket_chunks
from spendmatch.llm.documents import DOC_KEY, to_keyed_rows, to_keyed_texts
from spendmatch.operators.linking import connected_components
from spendmatch.operators.skew import skew_join
from spendmatch.sources.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
MAX_DISTANCE = 7
BUCKET_SIZE = 512
BLOCK_ROWS = 2**14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
    )
    bits = np.unpackbits(digests).reshape(-1, FINGERPRINT_BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def covering_masks(max_distance: int, base_mask: int = 0) -> np.ndarray:
    """Return masks that extend ``base_mask`` such that any ``max_distance`` other bits are all excluded by one mask.

    Each free bit is labelled with a non-zero vector over GF(2) of dimension ``max_distance + 1``. Some non-zero
    vector is orthogonal to the labels of the differing bits, and its mask excludes exactly the bits with orthogonal
    labels. Unit vectors are assigned first, so every mask gains a bit while more than ``max_distance`` are free.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    labels = list(
        zip(
            (bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1),
            cycle(vectors),
        )
    )
    masks = {
        sum(1 << bit for bit, label in labels if (label & vector).bit_count() % 2)
        for vector in vectors
    }
    return np.array(sorted(masks), np.uint64).view(np.int64) | base_mask


def _assign_lsh_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base_masks = batch["mask"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        for base_mask in np.unique(base_masks).tolist():
            members, masks = np.meshgrid(
                fingerprints[base_masks == base_mask],
                covering_masks(max_distance, base_mask),
            )
            yield pa.record_batch(
                {"fingerprint": members.ravel(), "mask": masks.ravel()}
            )


def _emit_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within buckets and emit at most one edge per member, to its union-find root."""
    for chunk in iter_bucket_chunks(batches, BLOCK_ROWS):
        buckets = chunk["bucket"].to_numpy()
        fingerprints = chunk["fingerprint"].to_numpy()
        roots = np.arange(len(buckets))
        remaining_in_bucket = np.searchsorted(buckets, buckets, "right") - roots
        members = np.arange(len(buckets))
        for offset in range(1, remaining_in_bucket.max()):
            members = members[remaining_in_bucket[members] > offset]
            differing_bits = (
                fingerprints[members] ^ fingerprints[members + offset]
            ).view(np.uint64)
            matches = members[np.bitwise_count(differing_bits) <= max_distance]
            while len(matches := matches[roots[matches] != roots[matches + offset]]):
                low, high = np.sort([roots[matches], roots[matches + offset]], axis=0)
                roots[high] = low
                while not np.array_equal(roots, grandparents := roots[roots]):
                    roots = grandparents
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[has_edge],
                "other": fingerprints[roots[has_edge]],
            }
        )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all pairs within ``max_distance`` bits.

    Fingerprints are deduplicated before bucketing. A bucket with more than ``bucket_size`` members is split with
    covering masks over the bits that can still differ, so no task compares a large group and no match is lost.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_size < 2**max_distance:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, and bucket_size at least 2 ** max_distance"
        )
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )
    pending = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ).distinct()
    final_buckets = []
    while not final_buckets or not pending.isEmpty():
        entries = pending.mapInArrow(
            partial(_assign_lsh_buckets, max_distance=max_distance),
            "fingerprint long, mask long",
        )
        # Deduplicate because different oversized buckets can produce the same sub-bucket.
        entries = materialize(
            (entries.distinct() if final_buckets else entries).select("*", bucket),
            "table-entries",
        )
        bucket_counts = entries.groupBy("bucket").count().filter(F.col("count") > 1)
        collisions = materialize(
            skew_join(entries, bucket_counts, ["bucket"]), "collisions"
        )
        final_buckets.append(
            collisions.filter(F.col("count") <= bucket_size).select(
                "bucket", "fingerprint"
            )
        )
        pending = collisions.filter(F.col("count") > bucket_size).select(
            "fingerprint", "mask"
        )
    buckets = (
        reduce(DataFrame.union, final_buckets)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(
        partial(_emit_spanning_edges, max_distance=max_distance),
        "fingerprint long, other long",
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and ``root``, the minimum fingerprint in its connected component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    rows = to_keyed_texts(docs).select(
        "doc_id", *DOC_KEY, compute_fingerprints("text").alias("fingerprint")
    )
    rows = materialize(rows, "fingerprints")
    roots = connected_components(find_fingerprint_edges(rows, max_distance)).toDF(
        "fingerprint", "root"
    )
    return skew_join(rows, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. Every shingle in the text counts, including repeats,
    and a text with too few words forms one shingle. Null and empty texts have fingerprint 0 and are matched like
    any other. Duplicate rows each get a result, a shared id does not link rows, and a group with only null ids has
    a null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    rows = _assign_components(docs, shingle_words, max_distance)
    components = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return skew_join(rows, components, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per group from ``find_near_duplicate_groups``, choosing one with the minimum id."""
    groups = _assign_components(docs, shingle_words, max_distance).groupBy("root")
    min_keys = materialize(
        groups.agg(F.min(F.struct(*DOC_KEY)).alias("first")).select("first.*"),
        "first-of-group",
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(DOC_KEY)
        .join(min_keys, DOC_KEY)
        .select("row.*")
    )

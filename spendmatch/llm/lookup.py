"""Count keys across a corpus and sum their lookup table values per document.

Keys are words or byte strings. Their cardinality is unbounded, but a few hot keys account for most occurrences.
The most frequent lookup rows, up to a size limit, are therefore broadcast and applied map-side, and the remaining
keys are joined. Both paths produce the same sums, and the texts are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmatch.llm.arrays import list_array, lengths_to_offsets, iter_text_chunks
from spendmatch.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, to_keyed_texts
from spendmatch.llm.units import range_hashes
from spendmatch.operators.skew import skew_join
from spendmatch.sources.scratch import materialize

CHUNK_BYTES = 2**20
BROADCAST_BYTES = 2**23
# A task merges its buffered counts above this many rows, and flushes them if more than half the limit remains.
MAX_BUFFERED_COUNTS = 2**19


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts keys from texts. ``extract`` returns the keys (at least one per text) and each text's start offset."""

    extract: Callable[[list[bytes]], tuple[pa.Array, np.ndarray]]
    spark_type: str


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("seen", "sum"), ("learned", "sum")])
    )
    return sums.select(["key", "seen_sum", "learned_sum"]).rename_columns(
        ["key", "seen", "learned"]
    )


def _value_counts(keys: pa.Array) -> tuple[pa.Array | np.ndarray, np.ndarray]:
    if pa.types.is_integer(keys.type):
        return np.unique_counts(keys.to_numpy())
    distinct_keys, counts = pc.value_counts(keys).flatten()
    return distinct_keys, counts.to_numpy()


def count_keys(
    docs: DataFrame, extractor: KeyExtractor, train_filter: Column
) -> DataFrame:
    """Count each ``key`` in all documents (``seen``) and in those matching ``train_filter`` (``learned``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            for is_training in chunk["train"].unique().to_pylist():
                texts = (
                    chunk["text"]
                    .filter(pc.equal(chunk["train"], is_training))
                    .to_pylist()
                )
                distinct_keys, counts = _value_counts(extractor.extract(texts)[0])
                buffer.append(
                    pa.table(
                        {
                            "key": distinct_keys,
                            "seen": counts,
                            "learned": counts * is_training,
                        }
                    )
                )
            if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop().to_batches(2**16)
        if buffer:
            yield from _merge_counts(buffer).to_batches(2**16)

    texts = to_keyed_texts(docs, train_filter.eqNullSafe(True).alias("train")).select(
        "text", "train"
    )
    counts = texts.mapInArrow(
        count_partition, f"key {extractor.spark_type}, seen long, learned long"
    )
    return counts.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("learned").alias("learned")
    )


def _collect_most_frequent(
    table: DataFrame, value_cols: list[str], budget_bytes: int
) -> pa.Table:
    """Collect the most frequent rows that fit in ``budget_bytes``, using a histogram of at most 256 bins."""
    frequency_bin = F.floor(4 * F.log2("seen"))
    row_bytes = (
        F.length("key") + 4 if dict(table.dtypes)["key"] == "binary" else F.lit(8)
    ) + 8 * len(value_cols)
    min_bin = 256
    for bin_idx, bin_bytes in sorted(
        table.groupBy(frequency_bin).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        budget_bytes -= bin_bytes
        if budget_bytes >= 0:
            min_bin = bin_idx
    return (
        table.where(frequency_bin >= min_bin)
        .select("key", *value_cols)
        .toArrow()
        .combine_chunks()
    )


def _codes(keys: pa.Array) -> np.ndarray:
    """Return integer keys unchanged and hash binary keys."""
    if pa.types.is_integer(keys.type):
        return keys.to_numpy()
    lengths = pc.binary_length(keys).to_numpy()
    data = pc.binary_join(list_array([0, len(keys)], keys), b"")[0].as_py()
    return range_hashes(data + bytes(8), lengths_to_offsets(lengths)[:-1], lengths)


class _KeyIndex:
    """Hash index over a lookup table. A key whose hash collides with an earlier row falls back to the join."""

    def __init__(self, table: pa.Table):
        codes = pd.Index(_codes(table["key"].combine_chunks()))
        self.table = table.filter(pa.array(~codes.duplicated()))
        self._codes = codes.drop_duplicates()

    def rows_of(self, keys: pa.Array) -> np.ndarray:
        """Return the row index of each key, or -1 if it is not found."""
        row_indices = self._codes.get_indexer(_codes(keys))
        if not pa.types.is_integer(keys.type):
            candidate_keys = self.table["key"].take(
                pa.array(row_indices, mask=row_indices < 0)
            )
            row_indices[
                pc.not_equal(candidate_keys, keys).fill_null(True).to_numpy()
            ] = -1
        return row_indices


def sum_by_document(
    docs: DataFrame,
    extractor: KeyExtractor,
    table: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, document key, ``n_keys`` and each value column summed over its extracted keys.

    ``table`` has ``key``, ``seen`` and value columns of type double. It must contain every key in ``docs``.
    """
    value_cols = [name for name in table.columns if name not in ("key", "seen")]
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(table, value_cols, broadcast_bytes)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = None
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            index = index or _KeyIndex(broadcast_table.value)
            keys, offsets = extractor.extract(chunk["text"].to_pylist())
            row_indices = index.rows_of(keys)
            misses = np.flatnonzero(row_indices < 0)
            columns = {name: chunk[name] for name in ["doc_id", *DOC_KEY]}
            columns |= {
                "n_keys": np.diff(offsets),
                "rare": list_array(misses.searchsorted(offsets), keys.take(misses)),
            }
            for name in value_cols:
                columns[name] = np.add.reduceat(
                    np.append(index.table[name].to_numpy(), 0.0)[row_indices],
                    offsets[:-1],
                )
            yield pa.record_batch(columns)

    schema = f"doc_id long, {DOC_KEY_SCHEMA}, n_keys long, rare array<{extractor.spark_type}>"
    partial_sums = to_keyed_texts(docs).mapInArrow(
        compute_partial_sums,
        schema + "".join(f", {name} double" for name in value_cols),
    )
    partial_sums = materialize(
        partial_sums.withColumn("row_no", F.monotonically_increasing_id()),
        "partial-sums",
    )
    rare_values = skew_join(
        partial_sums.select("row_no", F.explode("rare").alias("key")),
        table.drop("seen"),
        ["key"],
    )
    rare_sums = rare_values.groupBy("row_no").agg(
        F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias("rest")
    )
    totals = [
        (F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0.0))).alias(name)
        for name in value_cols
    ]
    return partial_sums.join(rare_sums, "row_no", "left").select(
        "doc_id", *DOC_KEY, "n_keys", *totals
    )

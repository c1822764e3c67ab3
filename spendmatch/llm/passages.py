"""Co-locate all occurrences of each text window in one small block, without shuffling individual windows.

Windows are bucketed by their minimizer, the minimum hash of their shorter n-grams, so identical windows share a
bucket. Adjacent windows usually share a minimizer and are shuffled as one *passage*. Three steps keep blocks small:

- Single-passage buckets contain no duplicates. They are pruned using only hashes, before any text is shuffled.
- Identical passages are deduplicated, so even a passage shared by a third of the corpus reaches its block once.
- Buckets that are still oversized are split using longer n-grams, up to the full window length.

Minimizers are used only for partitioning. Consumers compare the actual content of a block, and no window is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmatch.llm.arrays import run_start_mask, iter_text_chunks, iter_bucket_chunks
from spendmatch.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, to_keyed_texts
from spendmatch.llm.units import Units, ngram_hashes
from spendmatch.operators.skew import skew_join, spread
from spendmatch.sources.scratch import materialize, materialized

CHUNK_BYTES = 2**17
BUCKET_BYTES = 2**20
BLOCK_PASSAGES = 1024

POSITION_KEY = [*DOC_KEY, "start"]
SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, length long"
PASSAGE_SCHEMA = f"{SPAN_SCHEMA}, bucket long, digest binary, size int, text binary"

# Takes the passages of a block in corpus order; returns the passage index, start and length of each span.
SpanFinder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` units, bucketed by their n-grams of ``length - slack`` units."""

    units: type[Units]
    length: int
    slack: int

    def __post_init__(self):
        if not 0 <= self.slack < self.length:
            raise ValueError(
                f"Windows of length {self.length} cannot have a slack of {self.slack}"
            )

    def passages(
        self, units: Units
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's text index, start, stop and bucket. Every window belongs to exactly one passage."""
        ngrams = ngram_hashes(units.hashes(), self.length - self.slack).view(np.int64)
        buckets = _sliding_minimum(ngrams, self.slack + 1)
        starts = units.offsets[:-1]
        stops = units.offsets[1:] - self.length + 1
        is_boundary = np.append(run_start_mask(buckets), True)
        is_boundary[starts[stops > starts]] = is_boundary[stops[stops > starts]] = True

        # In periodic text, a minimizer leaving the window is replaced by an identical one. Splitting at some of these
        # points bounds passage length and keeps a passage with internal repeats from being alone in its bucket.
        boundaries = np.flatnonzero(is_boundary)
        repeats = (
            np.flatnonzero((ngrams[: len(buckets)] == buckets) & ~is_boundary[1:]) + 1
        )
        run_starts = boundaries[np.searchsorted(boundaries, repeats) - 1]
        is_boundary[
            repeats[
                run_start_mask(run_starts)
                | run_start_mask((repeats - run_starts) // self.length)
            ]
        ] = True

        boundaries = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(units.offsets, boundaries[:-1], "right") - 1
        valid = np.flatnonzero(boundaries[:-1] < stops[text_idx])
        return (
            text_idx[valid],
            boundaries[valid],
            boundaries[valid + 1] + self.length - 1,
            buckets[boundaries[valid]],
        )

    def list_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            text_idx, _, _, bucket = self.passages(
                self.units(chunk["text"].to_pylist())
            )
            yield pa.record_batch(
                {"doc_hash": chunk["doc_hash"].take(text_idx), "bucket": bucket}
            )

    def cut_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split texts, whose document offset is ``start``, into passages. An optional ``wanted`` column filters buckets."""
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            units = self.units(chunk["text"].to_pylist())
            text_idx, start, stop, bucket = self.passages(units)
            if "wanted" in chunk.column_names:
                mask = np.isin(bucket, chunk["wanted"].flatten().to_numpy())
                text_idx, start, stop, bucket = (
                    text_idx[mask],
                    start[mask],
                    stop[mask],
                    bucket[mask],
                )
            contents = units.cut(start, stop)
            columns = {
                "start": chunk["start"].to_numpy()[text_idx]
                + start
                - units.offsets[text_idx],
                "length": stop - start,
                "bucket": bucket,
                "digest": pa.array(map(xxhash.xxh3_128_digest, contents), pa.binary()),
                "size": pa.array(map(len, contents), pa.int32()),
                "text": pa.array(contents, pa.binary()),
            }
            yield pa.record_batch(
                {name: chunk[name].take(text_idx) for name in DOC_KEY} | columns
            )


def _find_colliding_passages(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return the passages that share a bucket with at least one other passage."""
    doc_buckets = texts.select("doc_hash", "text").mapInArrow(
        windows.list_buckets, "doc_hash long, bucket long"
    )
    with materialized(doc_buckets, "buckets") as buckets:
        shared = (
            buckets.groupBy("bucket")
            .count()
            .filter(F.col("count") > 1)
            .select("bucket")
        )
        shared_by_doc = (
            skew_join(buckets, shared, ["bucket"])
            .groupBy("doc_hash")
            .agg(F.collect_set("bucket").alias("wanted"))
        )
        shared_by_doc = materialize(shared_by_doc, "wanted-buckets")
    sources = skew_join(texts, shared_by_doc, ["doc_hash"]).select(
        *DOC_KEY, F.lit(0).alias("start"), "text", "wanted"
    )
    return materialize(
        sources.mapInArrow(windows.cut_passages, PASSAGE_SCHEMA), "passages"
    )


def _split_oversized_buckets(
    passages: DataFrame, windows: Windows, bucket_bytes: int
) -> DataFrame:
    """Split oversized buckets until none has more than ``bucket_bytes`` of distinct passages."""
    finalized = []
    while windows.slack:
        distinct = passages.select("bucket", "digest", "size").distinct()
        sizes = distinct.groupBy("bucket").agg(F.sum("size").alias("size"))
        oversized = materialize(
            sizes.filter(F.col("size") > bucket_bytes).select("bucket"),
            "crowded-buckets",
        )
        if oversized.isEmpty():
            break
        finalized.append(skew_join(passages, oversized, ["bucket"], "left_anti"))
        windows = replace(windows, slack=windows.slack // 4)
        sources = skew_join(passages, oversized, ["bucket"], "left_semi").select(
            *POSITION_KEY, "text"
        )
        passages = materialize(
            sources.mapInArrow(windows.cut_passages, PASSAGE_SCHEMA), "passages"
        )
    return reduce(DataFrame.unionByName, finalized, passages)


class SharedPassages:
    """Candidate passages in a corpus that may contain a duplicate window."""

    def __init__(
        self, docs: DataFrame, windows: Windows, bucket_bytes: int = BUCKET_BYTES
    ):
        self._passages = _split_oversized_buckets(
            _find_colliding_passages(to_keyed_texts(docs), windows),
            windows,
            bucket_bytes,
        )
        distinct = self._passages.groupBy("bucket", "digest").agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*POSITION_KEY)).alias("first"),
            F.first("text").alias("text"),
        )
        self._distinct = materialize(distinct, "distinct-passages")

    def copies(self) -> DataFrame:
        """Return the span of every duplicated passage, with ``is_first`` marking the first occurrence.

        Any passage whose position matches no first occurrence is a later duplicate. Joining on position rather than
        content avoids skew by distributing even the most duplicated passage across all tasks.
        """
        joined = skew_join(
            self._passages,
            self._distinct.select("first.*", "copies"),
            POSITION_KEY,
            "left",
        )
        copies = F.col("copies")
        return joined.filter(~copies.eqNullSafe(1)).select(
            *POSITION_KEY, "length", copies.isNotNull().alias("is_first")
        )

    def spans_in_blocks(self, find_spans: SpanFinder) -> DataFrame:
        """Run ``find_spans`` on blocks of distinct passages and map each span to its passage's first occurrence."""

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for buckets in iter_bucket_chunks(batches, BLOCK_PASSAGES):
                is_bucket_start = run_start_mask(buckets["bucket"].to_numpy())
                block = buckets.filter(
                    ~(is_bucket_start & np.append(is_bucket_start[1:], True))
                )
                if block.num_rows:
                    block = block.sort_by(
                        [(name, "ascending") for name in POSITION_KEY]
                    )
                    passage_idx, start, length = find_spans(block["text"].to_pylist())
                    spans = {
                        "start": block["start"].to_numpy()[passage_idx] + start,
                        "length": length,
                    }
                    yield pa.record_batch(
                        {name: block[name].take(passage_idx) for name in DOC_KEY}
                        | spans
                    )

        blocks = spread(
            self._distinct.select("bucket", "first.*", "text"), "bucket"
        ).sortWithinPartitions("bucket")
        return blocks.mapInArrow(search_blocks, SPAN_SCHEMA)

"""Remove every long byte substring that occurs more than once, using suffix sorting.

The full suffix array of the corpus is never materialized. Spark partitions the suffixes that could share a prefix
of the required length into blocks (see ``passages``), and each block is sorted to just that depth by bucket-pointer
refinement. A bucket that still contains multiple suffixes identifies a repeated substring.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmatch.llm.arrays import concat_ranges
from spendmatch.llm.documents import to_keyed_texts
from spendmatch.llm.passages import BUCKET_BYTES, SharedPassages, Windows
from spendmatch.llm.spans import gap_slices, window_spans, with_spans
from spendmatch.llm.suffix_array import SuffixArray
from spendmatch.llm.units import Bytes


def _find_repeated_substrings(
    passages: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    block = Bytes(passages)
    q = min(8, length)
    packed_grams = np.ndarray(
        len(block.data), ">u8", block.data + bytes(7), strides=(1,)
    )
    pointers = SuffixArray(packed_grams >> np.uint64(64 - 8 * q), q, length).pointers
    starts = concat_ranges(block.offsets[:-1], np.diff(block.offsets) - length + 1)
    buckets = pointers[starts]
    return window_spans(
        starts[np.bincount(buckets)[buckets] > 1], block.offsets, length
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        (b"".join(text[gap] for gap in gap_slices(ranges)) for text, ranges in rows),
        pa.binary(),
    )


def remove_repeated_bytes(
    docs: DataFrame, *, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed byte ranges (``spans``) and remaining bytes (``kept``).

    A byte is removed if a substring of ``min_bytes`` covering it also starts elsewhere, in the same document or
    another. All occurrences are removed, including the first. They may overlap, and are evaluated against the
    original input. ``kept`` is binary because a span may end inside a multi-byte character. ``bucket_bytes`` limits
    memory per task and does not affect the result.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Each row counts as a
    separate occurrence, so duplicate rows match each other whether or not their id is null. Other columns are
    ignored, and empty input returns no rows.
    """
    passages = SharedPassages(
        docs, Windows(Bytes, min_bytes, slack=min_bytes // 2), bucket_bytes
    )
    partial_matches = passages.spans_in_blocks(
        partial(_find_repeated_substrings, length=min_bytes)
    )
    texts = with_spans(
        to_keyed_texts(docs),
        partial_matches.unionByName(passages.copies().drop("is_first")),
    )
    return texts.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        F.arrow_udf(_remove_byte_spans, "binary")("text", "spans").alias("kept"),
    )

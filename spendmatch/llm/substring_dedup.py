"""Remove word spans that occur earlier in the corpus, using relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is partitioned into blocks by content (see ``passages``), so each passage
is compared only with the block that can yield a long factor; any other block would yield only short ones.
Each block is indexed by a suffix array, and each passage is factored greedily against the preceding text in it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmatch.llm.arrays import concat_ranges
from spendmatch.llm.documents import to_keyed_rows
from spendmatch.llm.passages import BUCKET_BYTES, SharedPassages, Windows
from spendmatch.llm.spans import total_span_length, gap_slices, window_spans, with_spans
from spendmatch.llm.suffix_array import SuffixArray
from spendmatch.llm.units import Words


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Find each element's nearest smaller value to the left, or -1 if there is none, using pointer jumping."""
    values = np.append(-1, values)
    left = np.arange(len(values)) - 1
    active = np.arange(1, len(values))
    while len(active := active[values[left[active]] > values[active]]):
        left[active] = left[left[active]]
    return values[left[1:]]


class ReferenceBlock:
    """Passages in corpus order, encoded as word ids. Each ends with a unique sentinel so no match extends past it."""

    def __init__(self, passages: list[bytes]):
        words = Words(passages)
        word_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
        self.symbols = np.insert(
            word_ids, words.offsets[1:], -1 - np.arange(len(passages))
        )
        self.offsets = words.offsets + np.arange(len(words.offsets))
        # A suffix's longest previous match is the nearest earlier-starting suffix on either side in the suffix array.
        suffixes = SuffixArray(
            self.symbols, 1, int(np.diff(self.offsets).max())
        ).suffixes
        self._sources = np.empty((2, len(suffixes)), np.int64)
        self._sources[:, suffixes] = (
            _nearest_smaller(suffixes),
            _nearest_smaller(suffixes[::-1])[::-1],
        )

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return, for each position, the length in words of the longest match that starts earlier."""
        sources = self._sources[:, positions].ravel()
        targets = np.tile(positions, 2)
        lengths = np.zeros(len(sources), np.int64)
        matching, length = np.flatnonzero(sources >= 0), 0
        while len(matching):
            lengths[matching] = length
            matching = matching[
                self.symbols[sources[matching] + length]
                == self.symbols[targets[matching] + length]
            ]
            length += 1
        return lengths.reshape(2, -1).max(axis=0)

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of the greedy factors of all passages. An unseen word is its own factor."""
        starts, lengths = [], []
        cursors = self.offsets[:-1]
        while len(cursors := cursors[self.symbols[cursors] >= 0]):
            starts.append(cursors)
            lengths.append(self.longest_match(cursors).clip(min=1))
            cursors = cursors + lengths[-1]
        return np.concatenate(starts), np.concatenate(lengths)


def _find_duplicate_spans(
    passages: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the spans covered by duplicate windows, both within long factors and across factor boundaries."""
    block = ReferenceBlock(passages)
    starts, lengths = block.factors()
    n_inside = (lengths - window + 1).clip(min=0)
    window_stops = (
        block.offsets[np.searchsorted(block.offsets, starts, "right")] - window
    )
    crossing = concat_ranges(
        starts + n_inside,
        (np.minimum(starts + lengths, window_stops) - starts - n_inside).clip(min=0),
    )
    duplicates = np.concatenate(
        [
            concat_ranges(starts, n_inside),
            crossing[block.longest_match(crossing) >= window],
        ]
    )
    return window_spans(np.sort(duplicates), block.offsets, window)


def _remove_word_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove each span and its trailing whitespace. If a span ends the text, also remove the whitespace before it."""
    if not spans:
        return text
    starts = np.append(Words([text]).starts - 1, len(text))
    cleaned = b"".join(
        text[gap]
        for gap in gap_slices(
            [{key: starts[span[key]] for key in span} for span in spans]
        )
    )
    return cleaned.rstrip() if spans[-1]["end"] == len(starts) - 1 else cleaned


def _remove_word_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = [
        _remove_word_spans(text or b"", ranges)
        for text, ranges in zip(texts.to_pylist(), spans.to_pylist())
    ]
    word_counts = pa.array((len(text.split()) for text in cleaned), pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, pa.binary()), word_counts], ["text", "n_words"]
    )


def _deduplicate_row_texts(
    docs: DataFrame, min_words: int, bucket_bytes: int
) -> DataFrame:
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    passages = SharedPassages(
        docs, Windows(Words, min_words, slack=min_words * 3 // 5), bucket_bytes
    )
    duplicate_passages = passages.copies().filter(~F.col("is_first")).drop("is_first")
    spans = passages.spans_in_blocks(
        partial(_find_duplicate_spans, window=min_words)
    ).unionByName(duplicate_passages)
    cleaned = F.arrow_udf(_remove_word_spans_batch, "text binary, n_words long")(
        F.col("row.text").cast("binary"), "spans"
    )
    return with_spans(to_keyed_rows(docs), spans).select(
        "row", "spans", cleaned.alias("kept")
    )


def find_duplicate_word_spans(
    docs: DataFrame, *, min_words: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, removed word ranges (``spans``) and remaining text (``kept``).

    Words are split on ASCII whitespace and compared without normalization. A word is removed if a window of
    ``min_words`` words covering it also starts earlier, either under a smaller id or in the same document. The
    first occurrence is therefore kept, and all matches are evaluated against the original input. ``bucket_bytes``
    limits memory per task and does not affect the result.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Null ids sort last.
    Different texts with the same id are ordered by hash; rows with the same id and text count as one document and
    all get its result. Other columns are ignored, and empty input returns no rows.
    """
    return _deduplicate_row_texts(docs, min_words, bucket_bytes).select(
        F.col("row.doc_id").alias("doc_id"),
        (F.col("kept.n_words") + total_span_length("spans")).alias("n_words"),
        "spans",
        F.col("kept.text").cast("string").alias("kept"),
    )


def remove_duplicate_word_spans(
    docs: DataFrame,
    *,
    min_words: int = 20,
    length_column: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_word_spans`` from ``text``, retaining all columns.

    A document is dropped if all its words are removed. Documents with no duplicate spans are unchanged, even if
    their text is null or empty. For the rest, ``length_column`` is set to the remaining character count.
    """
    is_unchanged = F.size("spans") == 0
    text = F.col("kept.text").cast("string")
    updated_row = F.col("row").withField("text", text)
    if length_column:
        updated_row = updated_row.withField(
            length_column, F.length(text).cast(docs.schema[length_column].dataType)
        )
    output_rows = F.when(is_unchanged, F.array("row")).when(
        F.col("kept.n_words") > 0, F.array(updated_row)
    )
    # Drop rows via inline instead of a filter: predicate pushdown would evaluate the span-removal UDF twice.
    return _deduplicate_row_texts(docs, min_words, bucket_bytes).select(
        F.inline(output_rows)
    )

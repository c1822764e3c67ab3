from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmatch.llm.arrays import iter_bucket_chunks
from spendmatch.llm.passages import SharedPassages, Windows
from spendmatch.llm.units import Bytes, Words
from tests.llm.corpus import make_documents_df, generate_text


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x0b\x1cé ", max_size=60).map(str.encode), max_size=5))
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words(texts)
    actual = words.to_arrow().to_pylist()
    assert [actual[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == [
        text.split() for text in texts
    ]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_normalization_lowercases_and_drops_punctuation_and_invalid_utf8():
    # The second value intentionally contains invalid UTF-8.
    words = Words.folded(pa.array(["«ÉTÉ», don't—STOP_2".encode(), b"a\xff\xfeb"]))
    assert words.to_arrow().cast("string").to_pylist() == [
        "été",
        "don",
        "t",
        "stop",
        "2",
        "a",
        "b",
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=50).map(str.encode), max_size=4),
    st.integers(1, 9),
    st.integers(0, 8),
)
def test_each_window_is_assigned_once_and_duplicates_share_a_bucket(
    texts, length, slack
):
    units = Bytes(texts)
    doc_indices, starts, ends, bucket_keys = Windows(
        Bytes, length, slack % length
    ).passages(units)
    locations = []
    buckets_by_window = defaultdict(list)
    for doc_index, start, end, key in zip(doc_indices, starts, ends, bucket_keys):
        assert end - start < 3 * length
        for position in range(start, end - length + 1):
            locations.append((doc_index, position - units.offsets[doc_index]))
            buckets_by_window[units.data[position : position + length]].append(key)
    assert locations == [
        (doc_index, pos)
        for doc_index, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]
    bucket_sizes = Counter(bucket_keys)
    assert all(
        len(set(keys)) == 1 and (len(keys) == 1 or bucket_sizes[keys[0]] > 1)
        for keys in buckets_by_window.values()
    )


def test_buckets_are_not_split_across_chunks():
    buckets = np.repeat(np.arange(6), [1, 9, 2, 2, 1, 5])
    batches = pa.table({"bucket": buckets}).to_batches(max_chunksize=3)
    chunks = [chunk["bucket"].to_pylist() for chunk in iter_bucket_chunks(batches, 4)]
    assert sum(chunks, []) == buckets.tolist()
    assert len(chunks) > 1 and sum(len(set(chunk)) for chunk in chunks) == 6


def test_phrase_shared_by_all_documents_does_not_skew_block_sizes(spark):
    phrase = generate_text(0, 19)
    docs = make_documents_df(
        spark,
        [
            (n, f"{generate_text(2 * n, 20)} {phrase} {generate_text(2 * n + 1, 20)}")
            for n in range(1, 3001)
        ],
    )

    def encode_block_size_as_span(passages):
        return np.array([0]), np.array([0]), np.array([len(passages)])

    def get_max_block_size(bucket_bytes):
        blocks = SharedPassages(
            docs, Windows(Words, 20, 12), bucket_bytes
        ).spans_in_blocks(encode_block_size_as_span)
        return max((block.length for block in blocks.collect()), default=0)

    assert get_max_block_size(20_000) < 1300 < 3000 <= get_max_block_size(10**9)

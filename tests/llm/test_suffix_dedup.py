import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmatch.llm import queries
from spendmatch.llm.suffix_array import SuffixArray
from spendmatch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_multiset,
    make_documents_df,
    generate_text,
    read_sample_rows,
    utf8,
)


def brute_force(documents, length):
    texts = [utf8(text) for _, text in documents]
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(documents, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_dedup_results(spark, documents, **options):
    rows = remove_repeated_bytes(
        make_documents_df(spark, documents), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 70))
def test_suffixes_are_sorted_and_bucketed_by_prefix_up_to_depth(symbols, depth):
    suffix_array = SuffixArray(np.array(symbols), 1, depth)
    prefixes = [symbols[pos : pos + depth] for pos in range(len(symbols))]
    ordered_prefixes = [prefixes[pos] for pos in suffix_array.suffixes]
    assert ordered_prefixes == sorted(prefixes)
    assert suffix_array.pointers.tolist() == [
        ordered_prefixes.index(prefix) for prefix in prefixes
    ]


def test_edge_case_documents_match_brute_force(spark):
    documents = make_edge_case_documents()
    assert collect_dedup_results(spark, documents) == Counter(
        brute_force(documents, 400)
    )


def test_duplicate_span_must_reach_min_length_within_one_document(spark):
    a, b, c = (generate_text(seed, 200)[:400] for seed in range(3))
    documents = [(1, f"<{a}>"), (2, f"[{a}]"), (3, f"<{b[:399]}>"), (4, f"[{b[:399]}]")]
    documents += [(5, c[:200]), (6, c[200:]), (7, c)]
    spans_by_doc = {
        doc_id: spans
        for doc_id, _, spans, _ in collect_dedup_results(spark, documents)
        if spans
    }
    assert spans_by_doc == {1: ((1, 401),), 2: ((1, 401),)}


@pytest.mark.parametrize("length, bucket_bytes", [(5, 2**20), (14, 2**20), (14, 60)])
def test_repetitive_text_matches_brute_force_across_bucket_sizes(
    spark, length, bucket_bytes
):
    rng = random.Random(length)
    fragments = ["a", "b", "é", "ab" * 9, "c", "d"]
    documents = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(40)
    ]
    actual = collect_dedup_results(
        spark, documents, min_bytes=length, bucket_bytes=bucket_bytes
    )
    assert actual == Counter(brute_force(documents, length))


def test_empty_input_returns_no_rows(spark):
    assert not collect_dedup_results(spark, [])


def test_query_matches_brute_force(spark, small_data):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(
            read_sample_rows(small_data), 400
        )
    )
    assert any(row[2] for row in expected)
    assert collect_multiset(queries.repeated_bytes(spark, small_data)) == expected

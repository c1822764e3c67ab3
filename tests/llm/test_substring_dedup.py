import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendmatch.llm import queries
from spendmatch.llm.passages import SharedPassages, Windows
from spendmatch.llm.substring_dedup import (
    ReferenceBlock,
    find_duplicate_word_spans,
    remove_duplicate_word_spans,
)
from spendmatch.llm.units import Words
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    collect_multiset,
    make_documents_df,
    generate_text,
    read_sample_rows,
    utf8,
)


def brute_force(documents, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = utf8(text).split(), set()
        for pos in range(len(words) - window + 1):
            if (ngram := tuple(words[pos : pos + window])) in seen:
                removed.update(range(pos, pos + window))
            seen.add(ngram)
        results[doc_id, text] = (
            doc_id,
            len(words),
            b" ".join(w for pos, w in enumerate(words) if pos not in removed),
        )
    return Counter(results[row] for row in documents)


def collect_dedup_results(spark, documents, **options):
    rows = find_duplicate_word_spans(
        make_documents_df(spark, documents), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, b" ".join(row.kept.encode().split())) for row in rows
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", min_size=1, max_size=25), min_size=1, max_size=4))
def test_each_factor_is_longest_previous_match(passages):
    block = ReferenceBlock([" ".join(passage).encode() for passage in passages])
    text, expected, pos = "|".join(passages) + "|", [], 0
    while pos < len(text):
        suffix = text[pos : text.index("|", pos)]
        length = max(
            (n for n in range(1, len(suffix) + 1) if text.index(suffix[:n]) < pos),
            default=1,
        )
        expected += [(pos, length)] if suffix else []
        pos += length
    assert sorted(zip(*block.factors())) == expected


def test_edge_case_documents_match_brute_force(spark):
    documents = [*make_edge_case_documents(), (11, "la " * 5000)]
    assert collect_dedup_results(spark, documents) == brute_force(documents, 20)


def test_detects_duplicate_window_across_factor_boundary(spark):
    words = generate_text(0, 26).split()
    documents = [
        (1, " ".join(words[:21])),
        (2, " ".join(words[2:24])),
        (3, " ".join(words)),
    ]
    assert (3, 26, " ".join(words[24:]).encode()) in collect_dedup_results(
        spark, documents
    )


@pytest.mark.parametrize("window, bucket_bytes", [(2, 2**20), (9, 2**20), (9, 60)])
def test_repetitive_text_matches_brute_force_across_bucket_sizes(
    spark, window, bucket_bytes
):
    rng = random.Random(window)
    fragments = ["a ", "A\n", "b  ", "a b " * 6]
    documents = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for n in rng.sample(range(99), 40)
    ]
    actual = collect_dedup_results(
        spark, documents, min_words=window, bucket_bytes=bucket_bytes
    )
    assert actual == brute_force(documents, window)


def test_duplicates_of_one_passage_are_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    docs = make_documents_df(spark, [(n, generate_text(0, 20)) for n in range(1000)])
    duplicates = SharedPassages(docs, Windows(Words, 20, slack=12)).copies()
    partition_sizes = collect_multiset(duplicates.select(F.spark_partition_id()))
    assert partition_sizes.total() == 1000 and max(partition_sizes.values()) < 250
    assert collect_multiset(duplicates.filter("is_first").select("doc_rank")) == {
        (0,): 1
    }


def test_shared_passage_is_kept_once_for_documents_with_same_id(spark):
    actual = collect_dedup_results(
        spark, [(1, f"x {generate_text(0, 30)}"), (1, f"y {generate_text(0, 30)}")]
    )
    assert sorted(len(text.split()) for _, _, text in actual) == [1, 31]


def test_span_removal_preserves_whitespace_and_schema_and_drops_only_emptied_documents(
    spark,
):
    passage = generate_text(0, 60)
    unchanged = [(1, f" {passage}\n"), (5, None), (6, " ")]
    docs = make_documents_df(
        spark,
        [
            *unchanged,
            (2, f"Title\n\n{passage} the\tend\n"),
            (3, f"Intro:\n{passage}\n"),
            (4, passage),
        ],
    )
    deduplicated = remove_duplicate_word_spans(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_multiset(deduplicated) == Counter(
        (*row, *CONFLICTING_COLUMNS)
        for row in [*unchanged, (2, "Title\n\nthe\tend\n"), (3, "Intro:")]
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_dedup_results(spark, [])


def test_query_matches_brute_force(spark, medium_data):
    expected = Counter(
        (
            doc_id,
            n_words,
            n_words - len(retained_text.split()),
            hashlib.sha256(retained_text).hexdigest(),
        )
        for doc_id, n_words, retained_text in brute_force(
            read_sample_rows(medium_data), 20
        ).elements()
    )
    assert any(row[2] for row in expected)
    assert collect_multiset(queries.copied_words(spark, medium_data)) == expected

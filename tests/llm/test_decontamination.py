import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmatch.llm import queries
from spendmatch.llm.alignment import align
from spendmatch.llm.decontamination import (
    find_contamination,
    extract_candidate_passages,
    remove_contaminated_documents,
)
from spendmatch.llm.documents import DOC_KEY_SCHEMA
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_multiset,
    make_documents_df,
    generate_text,
    read_sample_rows,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_alignment_score(item, passage):
    scores = Counter()
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            scores[i, j] = max(
                0,
                scores[i - 1, j - 1] + (2 if a == b else -1),
                scores[i - 1, j] - 1,
                scores[i, j - 1] - 1,
            )
    return max(scores.values(), default=0)


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=20)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_exact_and_near_duplicates_but_not_incidental_overlaps(spark):
    words = generate_text(100, 40).split()
    passages = {
        1: words,
        2: [f"{word.upper()}," for word in words],
        3: ["other" if i % 5 == 2 else word for i, word in enumerate(words)],
        4: [*words[:10], "well", "then", *words[10:25], *words[28:]],
        5: words[:8],
        6: words[::-1],
        7: [*words[:9], *generate_text(101, 500).split(), *words[20:29]],
    }
    docs_df = make_documents_df(
        spark,
        [
            (
                n,
                " ".join(
                    [generate_text(n, 50), *passages.get(n, []), generate_text(-n, 50)]
                ),
            )
            for n in range(1, 30)
        ],
    )
    matches = find_contamination(
        docs_df, table(spark, [(7, " ".join(words))], ITEMS_SCHEMA)
    ).collect()
    similarities = {1: 1.0, 2: 1.0, 3: (2 * 32 - 8) / 80, 4: (2 * 37 - 5) / 80}
    expected = [
        (n, 7, pytest.approx(similarity), 50, 50 + len(passages[n]))
        for n, similarity in similarities.items()
    ]
    assert sorted(map(tuple, matches)) == expected


def test_retains_seeds_for_widely_leaked_item(spark):
    item = generate_text(0, 20, vocabulary=30)
    docs_df = make_documents_df(
        spark,
        [(n, f"{generate_text(n, 20)} {item if n % 3 else ''}") for n in range(1, 300)],
    )
    matches_df = find_contamination(docs_df, table(spark, [(1, item)], ITEMS_SCHEMA))
    assert sorted(row.doc_id for row in matches_df.collect()) == [
        n for n in range(1, 300) if n % 3
    ]


def test_extracts_passages_only_around_clustered_seed_hits(spark):
    positions = {1: [2, 5, 3000, 6000, 6060, 9990, 9995], 2: [100, 161, 7000]}
    hits = [
        (0, 0, item, 2, position) for item in positions for position in positions[item]
    ]
    hits = spark.createDataFrame(
        hits, f"{DOC_KEY_SCHEMA}, item long, needed long, at long"
    )
    items_df = spark.createDataFrame(
        [(item, [0] * 10) for item in positions], "item long, words array<long>"
    )
    docs_df = spark.createDataFrame(
        [(0, 0, list(range(10_000)))], f"{DOC_KEY_SCHEMA}, words array<long>"
    )
    passages = (
        extract_candidate_passages(hits, items_df, docs_df)
        .select("item", "first", "passage")
        .collect()
    )
    bounds = [(0, 35), (5970, 6090), (9960, 10_000)]
    assert sorted(map(tuple, passages)) == [
        (1, start, list(range(start, stop))) for start, stop in bounds
    ]


def test_returns_earliest_best_match_per_item_when_document_contains_full_benchmark(
    spark,
):
    items = [(n, generate_text(n, 20)) for n in range(200)]
    edited_texts = [" ".join(["other", *text.split()[1:]]) for _, text in items]
    docs_df = make_documents_df(
        spark, [(1, " ".join(edited_texts + [text for _, text in items] * 2))]
    )
    expected = Counter((1, n, 1.0, 4000 + 20 * n, 4020 + 20 * n) for n, _ in items)
    assert (
        collect_multiset(find_contamination(docs_df, table(spark, items, ITEMS_SCHEMA)))
        == expected
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    shared_text = generate_text(1, 120)
    duplicate_text = generate_text(4, 90)
    items = [
        (1, shared_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (None, "été ÉTÉ 日本語"),
        (3, None),
        (4, ""),
        (5, "two words"),
    ]
    docs_df = make_documents_df(spark, make_edge_case_documents())
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    pairs = collect_multiset(
        find_contamination(docs_df, benchmark_df).select("doc_id", "item_id")
    )
    assert pairs == {
        (6, 1): 1,
        (-7, 1): 1,
        (None, 1): 1,
        (9, 1): 1,
        (8, 2): 4,
        (-7, None): 1,
    }
    clean_docs = [
        row
        for row in make_edge_case_documents()
        if shared_text[-200:] not in (row[1] or "") and row[1] != duplicate_text
    ]
    assert collect_multiset(
        remove_contaminated_documents(docs_df, benchmark_df)
    ) == collect_multiset(make_documents_df(spark, clean_docs))


def test_empty_inputs_return_no_rows(spark):
    assert find_contamination(
        make_documents_df(spark, []),
        table(spark, [(1, generate_text(0, 9))], ITEMS_SCHEMA),
    ).isEmpty()
    assert find_contamination(
        make_documents_df(spark, [(1, generate_text(0, 9))]),
        table(spark, [], ITEMS_SCHEMA),
    ).isEmpty()


def test_query_matches_brute_force_substring_search(spark, medium_data):
    def normalize(rows):
        return [
            (row_id, re.sub(r"[\W_]+", " ", f" {text.lower()} "))
            for row_id, text in rows
        ]

    docs = normalize(read_sample_rows(medium_data))
    items = normalize(read_sample_rows(medium_data, "benchmark", "item_id", "text"))
    expected = Counter(
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    )
    assert (
        expected
        and collect_multiset(
            queries.contaminated_documents(spark, medium_data).select(
                "doc_id", "item_id"
            )
        )
        == expected
    )

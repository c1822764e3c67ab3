import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendmatch.llm import queries, queries_sql
from spendmatch.llm.top_k import SortedLists, quantize, top_k
from tests.duck import assert_matches_sql
from tests.llm.corpus import collect_multiset, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if vec_id not in (None, query_id) and vector is not None
        ]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, min(-score, 2**63 - 1))
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=40),
    st.integers(1, 4),
)
def test_search_finds_top_k_with_ties_zeros_and_negative_weights(vectors, k):
    matrix = np.array(vectors)
    _, rows, scores = SortedLists(matrix).search(matrix[:1], np.array([[0, 1]]), k)
    expected = brute_force([(0, vectors[0])], list(enumerate(vectors)), k)
    assert list(zip(rows, scores)) == [row[2:] for row in expected]


def test_search_stops_early_when_upper_bound_cannot_exceed_kth_score():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    query = np.array([[5, -2, 1]])
    index = SortedLists(vectors)
    _, _, scores = index.search(query, np.zeros((1, 2), int), 10)
    assert scores.tolist() == sorted(vectors @ query[0], reverse=True)[:10]
    assert index.scores_computed < len(vectors) / 10


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 7, "block_queries": 2}])
def test_edge_case_vectors_match_brute_force_regardless_of_partitioning(spark, sizes):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-3, 3) for _ in range(rng.choice([0, 3, 4, 4]))])
        for n in range(-5, 50)
    ]
    query_vectors = [*rows[::6], (99, [0, 0, 0, 0])]
    rows += [*rows[:9], (None, [9, 9, 9, 9]), (60, None)]
    actual = top_k(
        table(spark, [*query_vectors, query_vectors[0], (61, None)], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        5,
        **sizes,
    )
    assert collect_multiset(actual) == Counter(brute_force(query_vectors, rows, 5))


@pytest.mark.parametrize("large", [2**30, 2**62])
def test_large_scores_are_exact_and_all_candidates_are_returned_when_fewer_than_k(
    spark, large
):
    rows = [(0, [large, 1]), (1, [large, 1]), (2, [large, 0]), (3, [1, 1])]
    actual = top_k(
        table(spark, rows[:1], VECTORS_SCHEMA), table(spark, rows, VECTORS_SCHEMA)
    )
    assert collect_multiset(actual) == Counter(brute_force(rows[:1], rows, 10))


def test_quantize_returns_null_for_vectors_with_null_or_non_finite_components(spark):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    vectors = table(spark, rows, "x array<float>").select(quantize(F.col("x"), 1024))
    assert [vector for (vector,) in vectors.collect()] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_integer_vector_with_null_component_is_excluded_from_queries_and_candidates(
    spark,
):
    vectors = table(spark, [(1, [1, 2]), (2, [9, None]), (3, [3, 4])], VECTORS_SCHEMA)
    assert collect_multiset(top_k(vectors, vectors)) == Counter(
        [(1, 1, 3, 11), (3, 1, 1, 11)]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    assert (
        top_k(empty_df, single_row_df).isEmpty()
        and top_k(single_row_df, empty_df).isEmpty()
    )


def test_query_matches_sql(spark, medium_data):
    assert_matches_sql(
        queries.nearest_vectors(spark, medium_data),
        queries_sql.NEAREST_VECTORS_SQL,
        medium_data,
    )

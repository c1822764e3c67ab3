import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendmatch.llm import queries
from spendmatch.llm.adaptive_ppm import adaptive_log_probabilities
from spendmatch.llm.language_model import (
    compute_adaptive_ppm_scores,
    compute_ppm_scores,
    train_ppm,
    compute_unigram_scores,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    read_sample_rows,
    utf8,
)


def iter_transitions(text, order):
    symbols = (256,) * order + tuple(utf8(text).lower()) + (256,)
    return (
        (symbols[i : i + order], symbols[i + order])
        for i in range(len(symbols) - order)
    )


def count_transitions(text, order):
    return Counter(iter_transitions(text, order))


class ReferencePpm:
    """Reference PPM model that backs off from the longest context, with symbol exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for (context, symbol), count in count_transitions(text, order).items():
                self.learn(context, symbol, count)

    def learn(self, context, symbol, count=1):
        for offset in range(self.order + 1):
            self.followers[context[offset:]][symbol] += count

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for offset in range(self.order + 1):
            if counts := self.followers.get(context[offset:]):
                denominator = sum(
                    count
                    for candidate, count in counts.items()
                    if candidate not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / denominator
                escape_prob, excluded = (
                    escape_prob * len(counts) / denominator,
                    excluded | counts.keys(),
                )
        return escape_prob / (257 - len(excluded))

    def score(self, text):
        return sum(
            count * math.log10(self.probability(*transition))
            for transition, count in count_transitions(text, self.order).items()
        )


def reference_adaptive_score(text, order):
    model, score = ReferencePpm([], order), 0.0
    for transition in iter_transitions(text, order):
        score += math.log10(model.probability(*transition))
        model.learn(*transition)
    return score


def reference_unigram_scores(texts, training_texts):
    def tokenize(text):
        return [*utf8(text).lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = sum(counts.values())
    for text in texts:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), total, score


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[-1]))

    assert sort_rows(actual) == [
        pytest.approx(row, abs=1e-6) for row in sort_rows(expected)
    ]


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra"], 2)
    assert sum(
        model.probability(tuple(b"ra"), symbol) for symbol in range(257)
    ) == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast_bytes", [(4, 2**23), (2, 200), (0, 0)])
def test_ppm_edge_cases_match_reference_across_broadcast_limits(
    spark, order, broadcast_bytes
):
    documents = make_edge_case_documents()
    model = ReferencePpm(
        [text for doc_id, text in documents if (doc_id or 0) > 1], order
    )
    scores_df = compute_ppm_scores(
        make_documents_df(spark, documents),
        F.col("doc_id") > 1,
        order=order,
        broadcast_bytes=broadcast_bytes,
    )
    assert_close(
        scores_df.select("doc_id", "score").collect(),
        [(doc_id, model.score(text)) for doc_id, text in documents],
    )


def test_unigram_edge_cases_match_reference_with_small_broadcast_limit(spark):
    doc_ids, texts = zip(*make_edge_case_documents())
    expected = reference_unigram_scores(
        texts, [text for doc_id, text in zip(doc_ids, texts) if (doc_id or 0) > 1]
    )
    scores_df = compute_unigram_scores(
        make_documents_df(spark, zip(doc_ids, texts)),
        F.col("doc_id") > 1,
        broadcast_bytes=2000,
    )
    assert_close(
        scores_df.drop("doc_rank", "doc_hash").collect(),
        [(doc_id, *row) for doc_id, row in zip(doc_ids, expected)],
    )


def test_pretrained_model_scores_unseen_corpus(spark):
    model = train_ppm(make_documents_df(spark, [(1, generate_text(0, 500))]), order=1)
    documents = [(1, generate_text(1, 50)), (2, "qzx jkv ??")]
    scores = (
        compute_ppm_scores(
            make_documents_df(spark, documents), False, pretrained=model, order=1
        )
        .orderBy("doc_id")
        .collect()
    )
    reference_model = ReferencePpm([generate_text(0, 500)], 1)
    assert [row.score for row in scores] == pytest.approx(
        [reference_model.score(text) for _, text in documents]
    )
    assert scores[0].bits_per_symbol < 4 < scores[1].bits_per_symbol


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("abA é", max_size=60), min_size=1, max_size=4), st.integers(0, 6)
)
def test_batched_adaptive_ppm_matches_sequential_reference(texts, order):
    expected = [reference_adaptive_score(text, order) for text in texts]
    assert adaptive_log_probabilities(
        list(map(utf8, texts)), order
    ).tolist() == pytest.approx(expected)


def test_adaptive_ppm_matches_reference_on_edge_cases_and_detects_repetition(spark):
    documents = make_edge_case_documents()
    scores = compute_adaptive_ppm_scores(make_documents_df(spark, documents)).collect()
    assert_close(
        [row[:2] for row in scores],
        [(doc_id, reference_adaptive_score(text, 4)) for doc_id, text in documents],
    )
    assert [row.doc_id for row in scores if row.bits_per_symbol < 1] == [10]


def test_handles_empty_training_set_and_empty_input(spark):
    assert compute_ppm_scores(
        make_documents_df(spark, [(1, "ab")]), False, order=1
    ).first().score == pytest.approx(-3 * math.log10(257))
    assert compute_ppm_scores(make_documents_df(spark, []), True, order=1).isEmpty()
    assert compute_unigram_scores(make_documents_df(spark, []), True).isEmpty()
    assert compute_adaptive_ppm_scores(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_data):
    doc_ids, texts = zip(*read_sample_rows(small_data))
    holdout_mask = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in doc_ids]
    training_texts = [
        text for text, is_holdout in zip(texts, holdout_mask) if not is_holdout
    ]
    model = ReferencePpm(training_texts, 4)
    rows = zip(
        doc_ids, holdout_mask, reference_unigram_scores(texts, training_texts), texts
    )
    expected = [
        (doc_id, is_holdout, *unigram_stats, model.score(text))
        for doc_id, is_holdout, unigram_stats, text in rows
    ]
    assert_close(
        queries.language_model_scores(spark, small_data)
        .drop("bits_per_symbol")
        .collect(),
        expected,
    )

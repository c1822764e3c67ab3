import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendmatch.llm import queries
from spendmatch.llm.documents import in_fold
from spendmatch.llm.toxicity import (
    minimise_risk,
    compute_toxicity_scores,
    train_on_labels,
    train_toxicity,
    remove_toxic_documents,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_multiset,
    make_documents_df,
    generate_text,
    read_sample_rows,
    table,
)

# Synthetic insults.
INSULTS = ["grobnak", "grobnakish", "snivvle", "Zorkface"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed):
    return f"{generate_text(seed, 60)} {', '.join(random.Random(seed).choices(INSULTS, k=3))}!"


def make_corpus(spark):
    return make_documents_df(
        spark,
        [
            (n, generate_text(n, 60) if n % 5 else generate_toxic_text(n))
            for n in range(1000)
        ],
    )


@pytest.fixture(scope="module")
def model(spark):
    positive_ids = table(
        spark, [(n,) for n in [*range(0, 1000, 15), 0, None, 5000]], "doc_id long"
    )
    return train_toxicity(
        make_corpus(spark), positive_ids, prior=0.2, max_examples=700, max_bytes=200_000
    )


def test_detects_unlabelled_toxic_documents_without_negative_labels(spark, model):
    scores = compute_toxicity_scores(make_corpus(spark), model).collect()
    assert sorted(doc_id for doc_id, score in scores if score >= 0.3) == list(
        range(0, 1000, 5)
    )


def test_generalises_to_unseen_stem_variants_from_two_positive_examples(spark):
    def generate_text_with_stem_variants(seed):
        return " ".join(
            [
                generate_text(seed, 60),
                *(f"{INSULTS[0]}{seed}x{variant}" for variant in range(6)),
            ]
        )

    docs = make_documents_df(
        spark,
        [
            (n, generate_text(n, 60) if n % 10 else generate_text_with_stem_variants(n))
            for n in range(100)
        ],
    )
    model = train_toxicity(docs, table(spark, [(0,), (10,)], "doc_id long"), prior=0.1)
    assert sorted(
        row.doc_id for row in remove_toxic_documents(docs, model, 0.3).collect()
    ) == [n for n in range(100) if n % 10]


def test_class_prior_corrects_for_unlabelled_positives():
    # All 100 positives and 400 of 1000 unlabelled examples have the feature. The prior implies 200 of the 400 are toxic.
    matrix = np.arange(500), np.zeros(500, int), np.ones(500)
    (weight,), bias = minimise_risk(matrix, 1, np.arange(1100) < 100, prior=0.2)
    assert (
        1 / (1 + np.exp(-bias - weight)) == pytest.approx(0.5, abs=0.05) and bias < -2
    )


def test_edge_case_documents_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    clean_docs = make_documents_df(spark, make_edge_case_documents())
    long_toxic_text = f"{generate_text(0, 20_000)} {' '.join(INSULTS * 20)}"
    docs = make_documents_df(
        spark,
        [
            *make_edge_case_documents(),
            (8, generate_toxic_text(1)),
            (None, generate_toxic_text(2)),
            (20, long_toxic_text),
        ],
    )
    assert collect_multiset(
        remove_toxic_documents(docs, model, 0.3)
    ) == collect_multiset(clean_docs)
    scores = [
        score for _, score in compute_toxicity_scores(clean_docs, model).collect()
    ]
    assert (
        len(scores) == len(make_edge_case_documents())
        and 0 < min(scores) == scores[0] == scores[1]
    )


def test_scores_are_zero_without_positive_examples(spark):
    docs = make_documents_df(spark, [(1, generate_toxic_text(1))])
    empty_docs = make_documents_df(spark, [])
    model = train_on_labels(
        docs, table(spark, [(1, 0), (1, None), (None, 1)], LABELS_SCHEMA)
    )
    assert compute_toxicity_scores(docs, model).first().score == 0
    assert compute_toxicity_scores(
        empty_docs, train_on_labels(empty_docs, table(spark, [], LABELS_SCHEMA))
    ).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark):
    labels = table(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA)
    flipped_labels = labels.withColumn(
        "toxic", F.when(in_fold(4, 2), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    baseline_model, flipped_model = (
        queries.train_toxicity_with_holdout(make_corpus(spark), labels_df)
        for labels_df in (labels, flipped_labels)
    )
    assert baseline_model.weights.any() and np.array_equal(
        baseline_model.weights, flipped_model.weights
    )


def test_query_is_accurate_on_held_out_documents(spark, large_data):
    labels = dict(read_sample_rows(large_data, "labels", "doc_id", "toxic"))
    rows = [
        row
        for row in queries.toxicity(spark, large_data).collect()
        if row.held_out and row.doc_id in labels
    ]
    positive_rate_by_label = [
        np.mean([row.predicted for row in rows if labels[row.doc_id] == label])
        for label in (0, 1)
    ]
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > 0.9

"""Toxicity classifier trained on confirmed toxic documents and unlabelled text, with no negative examples.

Training minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). Unlabelled text is treated as negative, and the loss from its toxic fraction is estimated from the
positive examples and subtracted. The model is linear in word and stem features, and uses only the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmatch.llm.arrays import (
    list_array,
    lengths_to_offsets,
    owners,
    iter_text_chunks,
)
from spendmatch.llm.documents import to_keyed_texts, text_bytes
from spendmatch.llm.units import Words
from spendmatch.sources.scratch import materialize

CHUNK_BYTES = 2**20
STEM_BYTES = (4, 5, 6, 7)
# Feature counts are normalised by the square root of text length, measured in units of this many words.
TYPICAL_WORDS = 200
# Minimum log-likelihood ratio for a feature's overrepresentation in toxic text. To be selected, a feature must also
# occur mostly in text estimated to be toxic.
MIN_EVIDENCE = 4.0
WEIGHT_DECAY = 0.3
TRAINING_STEPS = 300
LEARNING_RATE = 0.2


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every word, followed by those of every stem."""
    lengths = words.ends - words.starts
    word_indices = [np.arange(len(lengths))]
    hashes = [words.hashes()]
    for stem_bytes in STEM_BYTES:
        word_indices.append(long_word_idx := np.flatnonzero(lengths > stem_bytes))
        hashes.append(~words.hashes(stem_bytes)[long_word_idx])
    return np.concatenate(word_indices), np.concatenate(hashes).view(np.int64)


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO matrix (text index, feature index, value) of the given features, sorted by text index."""
    words = Words.folded(texts)
    word_idx, hashes = _extract_features(words)
    feat_idx = (
        pc.index_in(hashes, pa.array(features, pa.int64())).fill_null(-1).to_numpy()
    )
    coords, counts = np.unique_counts(
        owners(words.offsets)[word_idx[feat_idx >= 0]] << 32 | feat_idx[feat_idx >= 0]
    )
    scale = (1 + np.diff(words.offsets) / TYPICAL_WORDS) ** -0.5
    return coords >> 32, coords.astype(np.int32), counts * scale[coords >> 32]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> Column:
        """Return the toxicity probability of each row's full ``text``."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights, self.bias)
        )

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            features, weights, bias = broadcast_model.value
            logits = [np.empty(0)]
            for chunk in iter_text_chunks(
                [pa.record_batch({"text": texts})], CHUNK_BYTES
            ):
                text_idx, feat_idx, values = _build_feature_matrix(
                    chunk["text"], features
                )
                logits.append(
                    bias
                    + np.bincount(text_idx, values * weights[feat_idx], chunk.num_rows)
                )
            return pa.array(_sigmoid(np.concatenate(logits)))

        return probability(text_bytes())


def minimise_risk(
    matrix: tuple[np.ndarray, np.ndarray, np.ndarray],
    n_features: int,
    is_positive: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to sparse positive and unlabelled examples by minimising the non-negative risk with Adam.

    The loss is the squared error of the probability, which is bounded, as the estimator requires, and minimal at the
    true probability. A negative-class risk estimate below zero indicates overfitting and triggers a gradient ascent
    step. Weights are constrained to be non-negative so that benign words cannot offset toxic ones.
    """
    example_idx, feat_idx, values = matrix
    pos_coef = prior * is_positive / is_positive.sum()
    neg_coef = ~is_positive / (~is_positive).sum() - pos_coef
    decay = WEIGHT_DECAY * pos_coef.max()
    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    momentum, variance = np.zeros((2, len(parameters)))
    for step in range(1, TRAINING_STEPS + 1):
        probs = _sigmoid(
            parameters[-1]
            + np.bincount(example_idx, values * weights[feat_idx], len(is_positive))
        )
        dlogit = (
            neg_coef * probs - pos_coef * (1 - probs)
            if neg_coef @ probs**2 >= 0
            else -neg_coef * probs
        )
        dlogit *= 2 * probs * (1 - probs)
        grad = np.append(
            np.bincount(feat_idx, values * dlogit[example_idx], n_features)
            + decay * weights,
            dlogit.sum(),
        )
        momentum += 0.1 * (grad - momentum)
        variance += 0.01 * (grad**2 - variance)
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def _sample_examples(
    docs: DataFrame, toxic_ids: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample positive and unlabelled examples in hash order, up to the count and byte limits for each class."""
    sample_key = F.xxhash64("doc_id", "is_positive")
    ids = to_keyed_texts(docs).select("doc_id").dropna().distinct()
    classes = {
        True: ids.join(toxic_ids.select("doc_id"), "doc_id", "left_semi"),
        False: ids,
    }
    positive, unlabelled = (
        df.withColumn("is_positive", F.lit(label))
        .orderBy(sample_key)
        .limit(max_examples)
        for label, df in classes.items()
    )
    texts = to_keyed_texts(docs).join(F.broadcast(positive.union(unlabelled)), "doc_id")
    texts = materialize(
        texts.groupBy("doc_id", "is_positive").agg(F.min("text").alias("text")),
        "examples",
    )
    sizes = (
        texts.select(
            "is_positive", sample_key.alias("draw"), F.length("text").alias("size")
        )
        .toArrow()
        .sort_by("draw")
    )
    within_limit = F.lit(False)
    for label in classes:
        candidates = sizes.filter(pc.field("is_positive") == label)
        if n_selected := int(
            np.searchsorted(
                lengths_to_offsets(candidates["size"].to_numpy())[:-1], max_bytes
            )
        ):
            within_limit |= (F.col("is_positive") == label) & (
                sample_key <= candidates["draw"][n_selected - 1].as_py()
            )
    return texts.filter(within_limit)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per class, once per distinct word in a text, so each word form adds to its stem's count."""
    for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
        words = Words.folded(chunk["text"])
        word_idx, hashes = _extract_features(words)
        encoded = pa.array(hashes).dictionary_encode()
        text_idx, feat_idx, n_features = (
            owners(words.offsets),
            encoded.indices.to_numpy(),
            len(encoded.dictionary),
        )
        is_first = np.zeros(len(text_idx), bool)
        is_first[
            np.unique(text_idx << 32 | feat_idx[: len(text_idx)], return_index=True)[1]
        ] = True
        is_pos = chunk["is_positive"].to_numpy(False)[text_idx]
        counts = [
            np.bincount(feat_idx[(is_first & mask)[word_idx]], minlength=n_features)
            for mask in (is_pos, ~is_pos)
        ]
        yield pa.record_batch(
            [encoded.dictionary, *counts], ["feature", "positive", "unlabelled"]
        )


def _select_discriminative_features(
    examples: DataFrame, class_ratio: float, prior: float
) -> np.ndarray:
    """Select features whose positive count significantly exceeds ``class_ratio`` times their unlabelled count."""
    counts = examples.mapInArrow(
        _count_features, "feature long, positive long, unlabelled long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("positive").alias("found"),
        ((F.sum("unlabelled") + 1) * class_ratio).alias("expected"),
    )
    observed = F.col("found")
    expected = F.col("expected")
    llr = observed * F.log(observed / expected) - (observed - expected)
    selected = counts.filter(
        (llr >= MIN_EVIDENCE)
        & (observed > expected)
        & (prior * observed >= expected / 2)
    )
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    *,
    max_examples: int = 30_000,
    max_bytes: int = 2**27,
) -> ToxicityModel:
    """Train with documents whose ``doc_id`` is in ``toxic_ids`` as positives and all of ``docs`` as unlabelled data.

    ``prior`` is the fraction of ``docs`` that is toxic. Each class is sampled by hash, taking whole documents until it
    reaches ``max_examples`` documents or ``max_bytes`` of text. Feature counting and selection run in Spark; only the
    values of the selected features are collected to the driver.

    Documents are deduplicated by id, keeping the minimum text, and null ids are dropped. With no positive examples,
    the model scores every text as 0. Otherwise the prior is clamped to [0.0001, 0.9999].
    """
    examples = _sample_examples(docs, toxic_ids, max_examples, max_bytes)
    class_counts = dict(examples.groupBy("is_positive").count().collect())
    if True not in class_counts:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    features = _select_discriminative_features(
        examples, class_counts[True] / class_counts[False], prior
    )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            text_idx, feat_idx, values = _build_feature_matrix(chunk["text"], features)
            offsets = np.searchsorted(text_idx, np.arange(chunk.num_rows + 1))
            feature_cols = {
                "feature": list_array(offsets, feat_idx),
                "value": list_array(offsets, values),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", "is_positive")} | feature_cols
            )

    rows = examples.mapInArrow(
        vectorize,
        "doc_id long, is_positive boolean, feature array<int>, value array<double>",
    )
    rows = rows.toArrow().sort_by(
        [("is_positive", "ascending"), ("doc_id", "ascending")]
    )
    coo_cols = (
        pc.list_parent_indices(rows["feature"]),
        pc.list_flatten(rows["feature"]),
        pc.list_flatten(rows["value"]),
    )
    matrix = tuple(column.to_numpy() for column in coo_cols)
    return ToxicityModel(
        features,
        *minimise_risk(matrix, len(features), rows["is_positive"].to_numpy(), prior),
    )


def train_on_labels(
    docs: DataFrame, labels: DataFrame, **sample_limits: int
) -> ToxicityModel:
    """Run ``train_toxicity`` using ``doc_id, toxic`` labels for a random sample of the corpus.

    Labels of 0 are used only to estimate the prior. Null labels are ignored, and an id labelled both 0 and 1 is toxic.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    prior = doc_labels.agg(F.avg("toxic")).first()[0] or 0.0
    return train_toxicity(
        docs, doc_labels.filter(F.col("toxic") == 1), prior, **sample_limits
    )


def compute_toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for each row without a shuffle. Scores range from 0 to 1.

    Long texts are not truncated; null and empty texts get the model's minimum score. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input gives an empty result.
    """
    return docs.select("doc_id", model.score(docs).alias("score"))


def remove_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(docs) < threshold)

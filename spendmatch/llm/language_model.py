"""Score documents with a language model of the corpus. Junk and foreign-language text score low per byte."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmatch.llm.adaptive_ppm import adaptive_log_probabilities
from spendmatch.llm.arrays import iter_text_chunks
from spendmatch.llm.documents import DOC_KEY, to_keyed_texts
from spendmatch.llm.lookup import (
    BROADCAST_BYTES,
    KeyExtractor,
    count_keys,
    sum_by_document,
)
from spendmatch.llm.ppm import byte_ngram_extractor, add_ngram_probabilities
from spendmatch.llm.units import Words
from spendmatch.sources.scratch import materialize

# Words are lowercased, so none can collide with this token.
END_OF_TEXT = b"END"
CHUNK_BYTES = 2**16


def train_ppm(docs: DataFrame, *, order: int = 4) -> DataFrame:
    """Return the context trie's leaf counts over all documents as ``key, learned``. Save them to score other corpora."""
    return count_keys(docs, byte_ngram_extractor(order), F.lit(True)).select(
        "key", "learned"
    )


def compute_ppm_scores(
    docs: DataFrame,
    train_filter: Column | bool,
    *,
    pretrained: DataFrame | None = None,
    order: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, document key, ``score`` (log10 probability of its text) and ``bits_per_symbol``.

    The model is trained on every context in the rows matching ``train_filter``, plus any ``pretrained`` counts from
    ``train_ppm`` with the same order. The model is not pruned, and ``broadcast_bytes`` does not affect the results.

    The symbols are the bytes of the ASCII-lowercased text plus an end-of-text symbol, so a null or empty text is
    scored as that symbol alone. A null ``train_filter`` is treated as false. Duplicate rows are each counted and
    scored, including those with null ids. Other columns are ignored. Without training data, all symbols are equally
    likely. Empty input produces no rows.
    """
    extractor = byte_ngram_extractor(order)
    counts = count_keys(docs, extractor, F.lit(train_filter))
    if pretrained is not None:
        counts = counts.unionByName(
            pretrained.select("key", F.lit(0).alias("seen"), "learned")
        )
        counts = counts.groupBy("key").agg(
            F.sum("seen").alias("seen"), F.sum("learned").alias("learned")
        )
    observed_ngrams = add_ngram_probabilities(
        materialize(counts, "gram-counts"), order
    ).filter(F.col("seen") > 0)
    ngram_scores = materialize(
        observed_ngrams.select("key", "seen", F.log10("probability").alias("score")),
        "gram-scores",
    )
    bits_per_symbol = -F.col("score") * math.log2(10) / F.col("n_keys")
    doc_scores = sum_by_document(docs, extractor, ngram_scores, broadcast_bytes)
    return doc_scores.select(
        "doc_id", *DOC_KEY, "score", bits_per_symbol.alias("bits_per_symbol")
    )


def compute_adaptive_ppm_scores(docs: DataFrame, *, order: int = 4) -> DataFrame:
    """Return ``doc_id, score, bits_per_symbol`` for each row, using an adaptive model of that text alone.

    Requires no training pass or shuffle. Repetitive text needs few bits per symbol, and random bytes need many.
    Symbols and edge cases are handled as in ``compute_ppm_scores``. A long text is encoded in full by one model.
    """

    @F.arrow_udf("double")
    def log_probabilities(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES)
        scores = (
            adaptive_log_probabilities(chunk["text"].to_pylist(), order)
            for chunk in chunks
        )
        return pa.array(np.concatenate([[], *scores]))

    bits_per_symbol = -F.col("score") * math.log2(10) / (F.length("text") + 1)
    scored = to_keyed_texts(docs).withColumn("score", log_probabilities("text"))
    return scored.select("doc_id", "score", bits_per_symbol.alias("bits_per_symbol"))


def _extract_tokens(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    words = Words([b" ".join([text.lower(), END_OF_TEXT]) for text in texts])
    return words.to_arrow(), words.offsets


def compute_unigram_scores(
    docs: DataFrame,
    train_filter: Column | bool,
    *,
    smoothing: float = 0.1,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Score documents with a baseline unigram model.

    Returns each row's ``doc_id``, document key, ``n_tokens, n_known, train_tokens`` and log10 ``base_score``.
    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. ``smoothing`` is
    added to each token's training count, and one vocabulary entry is reserved for unknown tokens. Edge cases are
    handled as in ``compute_ppm_scores``.
    """
    extractor = KeyExtractor(_extract_tokens, "binary")
    counts = materialize(
        count_keys(docs, extractor, F.lit(train_filter)), "token-counts"
    )
    is_known = F.col("learned") > 0
    train_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(is_known)
    ).first()
    probability = (F.col("learned") + smoothing) / (
        train_tokens + smoothing * (vocab_size + 1)
    )
    token_scores = counts.select(
        "key",
        "seen",
        F.log10(probability).alias("score"),
        is_known.cast("double").alias("known"),
    )
    return sum_by_document(docs, extractor, token_scores, broadcast_bytes).select(
        "doc_id",
        *DOC_KEY,
        F.col("n_keys").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.col("score").alias("base_score"),
    )

"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion.

See Cleary and Witten, "Data compression using adaptive coding and partial string matching" (1984), and Moffat,
"Implementing the PPM data compression scheme" (1990).

The context trie is stored as a table. Each n-gram (a context and the next symbol) is packed into one integer with
the symbol in the lowest bits. Masking off the highest symbol gives the node for the next lower order. A node has
at most 257 children, so every join and window below operates on small groups regardless of data skew.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch.llm.arrays import lengths_to_offsets
from spendmatch.llm.lookup import KeyExtractor

# One symbol beyond the byte values marks the end of a text and pads the context before its start.
BOUNDARY_SYMBOL = 256
ALPHABET_SIZE = 257
SYMBOL_BITS = 9
MAX_ORDER = 6


def _extract_ngrams(texts: list[bytes], order: int) -> tuple[pa.Array, np.ndarray]:
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    symbols = np.frombuffer(
        b" " * order + b" ".join(texts).lower() + b" ", np.uint8
    ).astype(np.uint16)
    symbols[offsets[1:] + order - 1] = BOUNDARY_SYMBOL
    ngrams = np.zeros(offsets[-1], np.int64)
    for lag in range(order, -1, -1):
        lagged_symbols = symbols[order - lag : len(symbols) - lag].copy()
        for position in range(lag):
            lagged_symbols[np.minimum(offsets[:-1] + position, offsets[1:] - 1)] = (
                BOUNDARY_SYMBOL
            )
        ngrams <<= SYMBOL_BITS
        ngrams |= lagged_symbols
    return pa.array(ngrams), offsets


def byte_ngram_extractor(order: int) -> KeyExtractor:
    """Build an extractor that emits each ASCII-lowercased byte and the end symbol with ``order`` symbols of context."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be 0 to {MAX_ORDER}")
    return KeyExtractor(partial(_extract_ngrams, order=order), "long")


def _key_suffix(num_symbols: int) -> Column:
    return F.col("key").bitwiseAND((1 << SYMBOL_BITS * num_symbols) - 1)


def add_ngram_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Add the ``probability`` of each n-gram's last symbol given its context to a table of ``key, learned``.

    For a context seen n times with d distinct next symbols, a symbol seen c times has probability c / (n + d), and
    the escape probability is d / (n + d). After an escape, those d symbols are excluded and the lower-order
    probabilities are renormalized. Unseen contexts escape with probability 1, and the empty context backs off to
    a uniform distribution.
    """
    if order:
        lower_order = counts.groupBy(_key_suffix(order).alias("key")).agg(
            F.sum("learned").alias("learned")
        )
        lower_order = (
            add_ngram_probabilities(lower_order, order - 1)
            .select("key", "probability")
            .toDF("suffix", "fallback")
        )
        nodes = counts.withColumn("suffix", _key_suffix(order)).join(
            lower_order, "suffix"
        )
    else:
        nodes = counts.withColumn("fallback", F.lit(1 / ALPHABET_SIZE))
    context_window = Window.partitionBy("context")
    is_known = F.col("learned") > 0
    nodes = nodes.withColumn("context", F.shiftright("key", SYMBOL_BITS)).select(
        "*",
        F.sum("learned").over(context_window).alias("followed"),
        F.count_if(is_known).over(context_window).alias("different"),
        F.sum(F.when(is_known, F.col("fallback")))
        .over(context_window)
        .alias("excluded"),
    )
    denominator = F.col("followed") + F.col("different")
    probability = (
        F.when(is_known, F.col("learned") / denominator)
        .when(denominator == 0, F.col("fallback"))
        .otherwise(
            F.col("different")
            / denominator
            * F.col("fallback")
            / F.greatest(1 - F.col("excluded"), "fallback")
        )
    )
    return nodes.select(*counts.columns, probability.alias("probability"))

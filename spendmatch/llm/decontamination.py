"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

Rare word n-grams from the items serve as seeds. A fixed-size bit filter lets each task skip text with no seeds.
The remaining n-grams are joined with the seeds, so the benchmark can be any size. Where several seeds of an item
occur close together, the surrounding passage is extracted and scored against the item with Smith-Waterman alignment.

Seed rarity is estimated from the corpus frequencies of its words rather than the frequency of the seed itself.
Otherwise, the most heavily leaked items would lose their seeds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch.llm.alignment import GAP_PENALTY, MATCH_SCORE, align
from spendmatch.llm.arrays import list_array, iter_text_chunks
from spendmatch.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    to_keyed_rows,
    to_keyed_texts,
    text_bytes,
)
from spendmatch.llm.units import Words, ngram_hashes
from spendmatch.operators.skew import skew_join, spread
from spendmatch.sources.scratch import materialize

CHUNK_BYTES = 2**20
# The filter has 2**27 bits (16 MB). More keys only increase the false positives that reach the join.
FILTER_LOG_BITS = 27
# A seed is rare if its expected frequency times the number of items containing it is at most 1 in this many words.
RARE_SEED_INVERSE_FREQUENCY = 10**7
MIN_SEEDS = 2

WORDS_AND_NGRAMS_SCHEMA = "words array<long>, grams array<struct<seed long, at long>>"


def _build_bit_filter(keys: DataFrame) -> Broadcast:
    """Broadcast a bitmap indexed by the top ``FILTER_LOG_BITS`` bits of each value in a single-column DataFrame."""
    bit_index = F.shiftrightunsigned(keys.columns[0], 64 - FILTER_LOG_BITS) + 1
    bitmaps = keys.groupBy(F.bitmap_bucket_number(bit_index)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit_index))
    )
    bits = np.zeros(2 ** (FILTER_LOG_BITS - 3), np.uint8)
    for bucket, bitmap in bitmaps.collect():
        bits[(bucket - 1) * len(bitmap) : bucket * len(bitmap)] = np.frombuffer(
            bitmap, np.uint8
        )
    return keys.sparkSession.sparkContext.broadcast(bits)


def _probe_bit_filter(bit_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    bit_index = (hashes >> np.uint64(64 - FILTER_LOG_BITS)).view(np.int64)
    return np.flatnonzero(
        bit_filter.value[bit_index >> 3] >> (bit_index & 7).astype(np.uint8) & 1
    )


def _extract_words_and_ngrams(
    chunk: pa.RecordBatch, seed_words: int, bit_filter: Broadcast | None = None
) -> pa.RecordBatch:
    """Replace ``text`` with ``words`` (word hashes) and ``grams`` (n-grams passing the filter, with positions)."""
    words = Words.folded(chunk["text"])
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, seed_words)
    starts = (
        _probe_bit_filter(bit_filter, ngrams) if bit_filter else np.arange(len(ngrams))
    )
    text_idx = np.searchsorted(words.offsets, starts, "right") - 1
    in_bounds = starts + seed_words <= words.offsets[text_idx + 1]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    seeds = pa.StructArray.from_arrays(
        [ngrams[starts].view(np.int64), starts - words.offsets[text_idx]],
        ["seed", "at"],
    )
    chunk = chunk.drop_columns("text").append_column(
        "words", list_array(words.offsets, hashes.view(np.int64))
    )
    return chunk.append_column(
        "grams", list_array(starts.searchsorted(words.offsets), seeds)
    )


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Tokenize items and drop those too short for a seed. Items with identical words share an ``item`` hash."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_words_and_ngrams(chunk, seed_words)
            for chunk in iter_text_chunks(batches, CHUNK_BYTES)
        )

    texts = benchmark.select(F.col("item_id").cast("long"), text_bytes().alias("text"))
    items = texts.mapInArrow(tokenize, f"item_id long, {WORDS_AND_NGRAMS_SCHEMA}")
    return items.filter(F.size("grams") > 0).withColumn("item", F.xxhash64("words"))


def _compute_word_frequencies(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``word, share``: the smoothed relative corpus frequency of each word in the items."""
    vocabulary = items.select(F.explode("words").alias("word")).distinct()
    bit_filter = _build_bit_filter(vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            hashes = Words.folded(chunk["text"]).hashes()
            words, counts = np.unique_counts(
                hashes[_probe_bit_filter(bit_filter, hashes)].view(np.int64)
            )
            # Count all filtered-out words under the sentinel hash 0.
            yield pa.record_batch(
                {
                    "word": np.append(words, 0),
                    "n": np.append(counts, len(hashes) - counts.sum()),
                }
            )

    counts = (
        texts.select("text")
        .mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts, "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return vocabulary.join(counts, "word", "left").select(
        "word", ((F.zeroifnull("n") + 1) / (total + 1)).alias("share")
    )


def _select_rare_seeds(
    texts: DataFrame, items: DataFrame, seed_words: int
) -> DataFrame:
    """Return rare seeds as ``item, seed, needed``. The rarer half of an item's n-grams is kept even if common."""
    ngrams_with_words = F.transform(
        "grams",
        lambda ngram: ngram.withField(
            "words", F.slice("words", ngram["at"].cast("int") + 1, seed_words)
        ),
    )
    ngrams = items.select("item", F.inline(ngrams_with_words)).drop("at").distinct()
    item_counts = ngrams.groupBy("seed", "words").agg(F.count("*").alias("items"))
    word_freqs = skew_join(
        item_counts.withColumn("word", F.explode("words")),
        _compute_word_frequencies(texts, items),
        ["word"],
    )
    seed_scores = word_freqs.groupBy("seed").agg(
        F.round(F.log(F.max("items") * F.product("share")), 6).alias("log_chance")
    )
    item_window = Window.partitionBy("item")
    ranked = skew_join(ngrams, seed_scores, ["seed"]).select(
        "*",
        F.row_number().over(item_window.orderBy("log_chance", "seed")).alias("rank"),
        F.count("*").over(item_window).alias("grams"),
    )
    is_rare = F.exp("log_chance") * RARE_SEED_INVERSE_FREQUENCY <= 1
    seeds = ranked.filter(
        is_rare | (F.col("rank") <= F.greatest(F.col("grams") / 2, F.lit(MIN_SEEDS)))
    )
    return seeds.select(
        "item", "seed", F.least("grams", F.lit(MIN_SEEDS)).alias("needed")
    )


def extract_candidate_passages(
    hits: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the ``passage`` around each cluster with enough hits, its word offset ``first``, and ``item_words``.

    ``hits`` has the document key and ``item, needed, at``; ``items`` and ``documents`` each have ``words``. A long
    document has spurious hits for many items, so it is sliced at the join instead of being copied for each item.
    """
    positions = F.col("places")
    min_hits = F.col("needed")
    pairs = hits.groupBy(*DOC_KEY, "item", "needed").agg(
        F.sort_array(F.collect_set("at")).alias("places")
    )
    pairs = skew_join(
        pairs.filter(F.size(positions) >= min_hits),
        items.selectExpr("item", "words AS item_words"),
        ["item"],
    )
    # Beyond this distance from a seed, gap penalties exceed the maximum possible match score.
    max_distance = F.size("item_words") * (1 + MATCH_SCORE // GAP_PENALTY)

    def is_cluster_boundary(hit_idx: Column) -> Column:
        return F.coalesce(
            F.get(positions, hit_idx) - F.get(positions, hit_idx - 1)
            > 2 * max_distance,
            F.lit(True),
        )

    def get_cluster_bounds(start_idx: Column, stop_idx: Column) -> Column:
        offset = F.greatest(F.get(positions, start_idx) - max_distance, F.lit(0)).cast(
            "int"
        )
        length = (F.get(positions, stop_idx - 1) + max_distance - offset).cast("int")
        return F.struct(
            (stop_idx - start_idx).alias("n_hits"),
            offset.alias("first"),
            length.alias("length"),
        )

    pairs = pairs.withColumn(
        "breaks", F.filter(F.sequence(F.lit(0), F.size(positions)), is_cluster_boundary)
    )
    clusters = F.zip_with(
        "breaks", F.slice("breaks", 2, F.size("breaks")), get_cluster_bounds
    )
    bounds = pairs.select(
        *DOC_KEY, "item", "item_words", min_hits, F.inline(clusters)
    ).filter(F.col("n_hits") >= min_hits)
    passage = F.slice("words", F.col("first") + 1, F.col("length")).alias("passage")
    return (
        spread(bounds, *DOC_KEY)
        .join(documents, DOC_KEY)
        .select(*DOC_KEY, "item", "item_words", "first", passage)
    )


def _align_passages(
    batches: Iterator[pa.RecordBatch], min_similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield the best alignment of each passage with its item, if it meets ``min_similarity``."""
    for batch in batches:
        matches = []
        for row_idx, offset in enumerate(batch["first"].to_pylist()):
            item, passage = (
                batch[name][row_idx].values.to_numpy()
                for name in ("item_words", "passage")
            )
            if np.isin(item, passage).sum() >= min_similarity * len(item):
                if best := align(
                    item, passage, min_similarity * MATCH_SCORE * len(item)
                ):
                    matches.append(
                        (
                            row_idx,
                            best[0] / (MATCH_SCORE * len(item)),
                            offset + best[1],
                            offset + best[2],
                        )
                    )
        if matches:
            row_indices, *values = map(np.array, zip(*matches))
            columns = {
                name: batch[name].take(row_indices) for name in [*DOC_KEY, "item"]
            }
            yield pa.record_batch(
                columns | dict(zip(["similarity", "start", "end"], values))
            )


def _find_matches(
    docs: DataFrame, items: DataFrame, seed_words: int, min_similarity: float
) -> DataFrame:
    """Return the best match per document and item, as the document key and ``item, similarity, start, end``."""
    texts = to_keyed_texts(docs).drop("doc_id")
    items = items.dropDuplicates(["item"])
    seeds = materialize(_select_rare_seeds(texts, items, seed_words), "seeds")
    bit_filter = _build_bit_filter(seeds.select("seed"))
    min_hits = seeds.agg(F.min("needed")).first()[0] or 1

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            chunk = _extract_words_and_ngrams(chunk, seed_words, bit_filter)
            yield chunk.filter(np.diff(chunk["grams"].offsets) >= min_hits)

    candidates = materialize(
        texts.mapInArrow(
            filter_candidates, f"{DOC_KEY_SCHEMA}, {WORDS_AND_NGRAMS_SCHEMA}"
        ),
        "suspects",
    )
    hits = skew_join(candidates.select(*DOC_KEY, F.inline("grams")), seeds, ["seed"])
    passages = extract_candidate_passages(
        hits, items, candidates.select(*DOC_KEY, "words").dropDuplicates(DOC_KEY)
    )
    schema = f"{DOC_KEY_SCHEMA}, item long, similarity double, start long, end long"
    aligned = passages.mapInArrow(
        partial(_align_passages, min_similarity=min_similarity), schema
    )
    best = F.min_by(
        F.struct("similarity", "start", "end"), F.struct(-F.col("similarity"), "start")
    ).alias("best")
    return materialize(
        aligned.groupBy(*DOC_KEY, "item").agg(best).select(*DOC_KEY, "item", "best.*"),
        "matches",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    seed_words: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, item_id, similarity, start, end`` for each document and each benchmark item it contains.

    ``benchmark`` has ``item_id, text``. Words are runs of letters and digits, compared case-insensitively.
    ``similarity`` is the alignment score divided by that of an exact copy, so 0.5 allows a third of the words to be
    replaced or half to be truncated. ``start`` and ``end`` are word offsets in the document; ties go to the earliest
    passage. A copy is detected if it retains two rare seeds, or the item's only seed. Clean documents produce no rows.

    Null and empty texts are clean, and long texts are searched in full. Items with fewer than ``seed_words`` words
    never match. Null ids are preserved, and duplicate rows in either input each produce a result. Other columns
    are ignored. The result is empty if either input is empty.
    """
    items = materialize(_prepare_benchmark_items(benchmark, seed_words), "items")
    matches = skew_join(
        _find_matches(docs, items, seed_words, min_similarity),
        items.select("item", "item_id"),
        ["item"],
    )
    contaminated = skew_join(to_keyed_texts(docs).drop("text"), matches, DOC_KEY)
    return contaminated.select("doc_id", "item_id", "similarity", "start", "end")


def remove_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    seed_words: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    matches = _find_matches(
        docs,
        materialize(_prepare_benchmark_items(benchmark, seed_words), "items"),
        seed_words,
        min_similarity,
    )
    return skew_join(
        to_keyed_rows(docs), matches.select(*DOC_KEY), DOC_KEY, "left_anti"
    ).select("row.*")

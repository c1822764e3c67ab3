"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Vectors are partitioned into shards and queries into blocks, both of bounded size. For each (shard, block) pair,
a task builds one sorted list per dimension and scans the lists in parallel. The values at the current depth give
an upper bound on the score of any unseen vector, so a query stops once that bound is below its k-th score. Spark
then merges the per-shard results. Scans stop early when a few dimensions dominate the score; on dense,
unstructured vectors they read most of a shard, as any exact method must.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch.operators.skew import spread
from spendmatch.sources.scratch import materialize

SHARD_ROWS = 2**13
BLOCK_QUERIES = 2**13
QUERY_BATCH_SIZE = 128
INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


class SortedLists:
    """Vector index with one list of row indices per dimension, sorted by descending value."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._rows = np.argsort(-vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self.scores_computed = 0

    def search(
        self, queries: np.ndarray, skip_ranges: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and score of each query's top ``k``, breaking ties by lowest row index.

        A query scans a list in descending order if its component is positive and in ascending order if negative.
        ``skip_ranges`` holds the ``[start, stop)`` range of rows to exclude for each query. Queries run as a batch,
        so a vector reached by one of them is scored for all active queries.
        """
        unseen = np.ones(len(self._vectors), bool)
        active = np.arange(len(queries))
        best = np.empty(0, int), np.empty(0, int), np.empty(0, queries.dtype)
        depth = 0
        while len(active) and unseen.any():
            prev_depth = depth
            depth = min(2 * depth + k, len(unseen))
            weights = queries[active]
            visited = np.zeros_like(unseen)
            visited[self._rows[prev_depth:depth, (weights > 0).any(axis=0)]] = True
            visited[self._rows[::-1][prev_depth:depth, (weights < 0).any(axis=0)]] = (
                True
            )
            # Score all remaining rows at full depth: an all-zero query scans no list and ties on every row.
            rows = np.flatnonzero(unseen & visited if depth < len(unseen) else unseen)
            unseen[rows] = False
            best = _merge_top_k(
                best, self._score(queries, skip_ranges, active, rows, k), k
            )

            bounds = (
                weights
                * np.where(weights > 0, self._values[depth - 1], self._values[-depth])
            ).sum(axis=1)
            kth_idx = np.searchsorted(best[0], active) + k - 1
            finished = kth_idx < np.searchsorted(best[0], active, "right")
            finished[finished] = best[2][kth_idx[finished]] > bounds[finished]
            active = active[~finished]
        return best

    def _score(
        self,
        queries: np.ndarray,
        skip_ranges: np.ndarray,
        active: np.ndarray,
        rows: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute full scores for newly visited rows (the random access step) and return the top-k candidates."""
        scores = queries[active] @ self._vectors[rows].T
        self.scores_computed += scores.size
        is_candidate = (rows < skip_ranges[active, :1]) | (
            rows >= skip_ranges[active, 1:]
        )
        if len(rows) > k:
            is_candidate &= (
                scores
                >= np.partition(
                    np.where(is_candidate, scores, scores.min()), -k, axis=1
                )[:, [-k]]
            )
        query_idx, row_idx = np.nonzero(is_candidate)
        return active[query_idx], rows[row_idx], scores[query_idx, row_idx]


def _merge_top_k(
    best: tuple[np.ndarray, ...], candidates: tuple[np.ndarray, ...], k: int
) -> tuple[np.ndarray, ...]:
    query_idx, row_idx, scores = map(np.concatenate, zip(best, candidates))
    order = np.lexsort([row_idx, -scores, query_idx])
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[order], row_idx[order], scores[order]


def _to_exact_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix, using the fastest dtype that keeps inner products exact."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    max_score = max(int(matrix.max()), -int(matrix.min())) ** 2 * matrix.shape[1]
    return matrix.astype(
        np.float64
        if max_score < 2**53
        else np.int64 if max_score <= INT64_INFO.max else object
    )


def _search_shard(rows: pa.Table, k: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    is_query = rows["is_query"].to_numpy()
    matrix = _to_exact_matrix(rows["vector"])
    query_ids = ids[is_query]
    queries = matrix[is_query]
    vec_ids = ids[~is_query]
    index = SortedLists(matrix[~is_query])
    skip_ranges = np.stack(
        [np.searchsorted(vec_ids, query_ids, side) for side in ("left", "right")],
        axis=1,
    )
    results = []
    for start in range(0, max(len(queries), 1), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        query_idx, row_idx, scores = index.search(queries[batch], skip_ranges[batch], k)
        scores = scores.clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        results.append(
            pa.table(
                {
                    "query_id": query_ids[batch][query_idx],
                    "vec_id": vec_ids[row_idx],
                    "score": scores,
                }
            )
        )
    return pa.concat_tables(results)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    return non_null.filter(~F.exists("vector", F.isnull))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products.

    Both inputs need ``vec_id`` and an integer ``vector``; see ``quantize``. Ties are broken by lowest id. A query
    never matches a row with its own id, and returns all other rows if there are fewer than ``k``. Shard and block
    sizes do not affect the result.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are clamped to
    the int64 range. Duplicate vector rows are separate candidates, while queries are deduplicated by id, keeping the
    minimum vector. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector")),
        "queries",
    )
    # Shard by row number so duplicates do not cause skew. Materialize to keep the assignment stable across retries.
    vectors = materialize(
        _filter_valid_vectors(vectors).withColumn(
            "row_no", F.monotonically_increasing_id()
        ),
        "vectors",
    )
    n_shards = vectors.count() // shard_rows + 1
    n_blocks = queries.count() // block_queries + 1

    def assign_partitions(
        df: DataFrame, is_query: bool, shard: Column, block: Column
    ) -> DataFrame:
        partition_cols = shard.cast("int").alias("shard"), block.cast("int").alias(
            "block"
        )
        return df.select(
            "vec_id", "vector", F.lit(is_query).alias("is_query"), *partition_cols
        )

    queries = queries.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    vectors = vectors.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    combined = assign_partitions(
        queries, True, F.col("copy"), F.pmod(F.xxhash64("vec_id"), n_blocks)
    )
    combined = combined.union(
        assign_partitions(
            vectors, False, F.pmod(F.xxhash64("row_no"), n_shards), F.col("copy")
        )
    )
    grouped = spread(combined, "shard", "block").groupBy("shard", "block")
    candidates = grouped.applyInArrow(
        lambda rows: _search_shard(rows, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )

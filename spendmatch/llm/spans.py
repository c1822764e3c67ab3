"""Helpers for spans: byte or word ranges to remove from documents."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch.llm.documents import DOC_KEY
from spendmatch.operators.skew import skew_join
from spendmatch.sources.scratch import materialize


def window_spans(
    starts: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge windows at sorted ``starts`` in concatenated texts, returning each span's text index, start and length."""
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window) | (np.diff(text_idx) > 0)
    text_idx = text_idx[is_boundary[:-1]]
    first_starts = starts[is_boundary[:-1]]
    last_starts = starts[is_boundary[1:]]
    return (
        text_idx,
        first_starts - offsets[text_idx],
        last_starts - first_starts + window,
    )


def with_spans(keyed_rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` column of sorted ``start, end`` ranges per document, merging overlapping and adjacent spans."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    spans = spans.groupBy(*DOC_KEY, "start").agg(
        F.max(F.col("start") + F.col("length")).alias("end")
    )
    prev_end = F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", F.col("start") > prev_end).withColumn(
        "run", F.count_if("apart").over(doc_window)
    )
    merged = spans.groupBy(*DOC_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    doc_spans = merged.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    joined = skew_join(keyed_rows, materialize(doc_spans, "spans"), DOC_KEY, "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def total_span_length(spans_col: str) -> Column:
    """Return the total length of a row's spans."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def gap_slices(spans: list[dict[str, int]]) -> list[slice]:
    """Return slices for the ranges before, between and after sorted spans."""
    starts = [0, *(span["end"] for span in spans)]
    return list(map(slice, starts, [*(span["start"] for span in spans), None]))

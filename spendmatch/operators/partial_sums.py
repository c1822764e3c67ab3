"""Map-side partial aggregation that uses bounded memory regardless of partition size."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 32 * 1024 * 1024


def compute_partial_sums(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Sum ``measures`` by ``keys`` within each ``chunk_bytes``-sized chunk of a partition.

    A key may still have several rows, so the caller must do the final aggregation. Measure types are preserved.
    Each chunk is sorted by the first key so that similar rows are adjacent, which improves shuffle compression.
    """

    def is_overflow_safe(values: pa.ChunkedArray) -> bool:
        dtype = values.type
        limit = (
            10 ** (dtype.precision - dtype.scale)
            if pa.types.is_decimal(dtype)
            else 2 ** (dtype.bit_width - 1)
        )
        return (
            pc.sum(pc.abs(values.cast(pa.float64(), safe=False)), min_count=0).as_py()
            < limit / 2
        )

    def aggregate_chunk(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunk = pa.Table.from_batches(batches)
        # Arrow overflows silently, so a chunk that could overflow is left for Spark to sum.
        if all(is_overflow_safe(chunk[name]) for name in measures):
            sums = chunk.group_by(list(keys), use_threads=False).aggregate(
                [(name, "sum") for name in measures]
            )
            sums = sums.select([*keys, *(f"{name}_sum" for name in measures)])
            chunk = sums.rename_columns(chunk.column_names).cast(chunk.schema)
        return chunk.sort_by(keys[0]).to_batches(max(map(len, batches)))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from aggregate_chunk(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from aggregate_chunk(buffer)

    projected = df.select(*keys, *measures)
    return projected.mapInArrow(aggregate_partition, projected.schema)

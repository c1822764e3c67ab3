"""Hierarchical multi-length packing: training sequences of several context sizes, grouped into balanced steps.

Attention cost is quadratic in sequence length, so short documents are cheaper in short sequences. Each piece of
a document is assigned to the shortest tier it fits, each tier uses best-fit bin packing, and gaps in long windows
are filled from the shorter tiers. Packing runs within each partition and needs no shuffle. Only step balancing
is global, and it considers only the sequence costs.
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendmatch.llm.arrays import iter_text_chunks
from spendmatch.llm.documents import to_keyed_texts
from spendmatch.llm.tokenizer import BatchEncoder
from spendmatch.operators.skew import with_running_totals
from spendmatch.sources.scratch import materialize

TIERS = (512, 1024, 2048)
ID_BYTES = 4
CHUNK_BYTES = 2**21

PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "tier": pa.int32(),
        "attention_cost": pa.int64(),
        "pieces": pa.list_(PIECE_TYPE),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        byte_offset = length * ID_BYTES
        return replace(self, ids=self.ids[:byte_offset]), replace(
            self, start=self.start + length, ids=self.ids[byte_offset:]
        )


PackedWindows = list[tuple[int, list[Piece]]]


def _pack_best_fit(pieces: list[Piece], tier: int) -> deque[tuple[int, list[Piece]]]:
    """Pack length-sorted pieces by best-fit decreasing. Return ``(free_space, pieces)`` per window, fullest first."""
    windows: list[tuple[int, list[Piece]]] = []
    for piece in reversed(pieces):
        best_idx = bisect_left(windows, len(piece), key=lambda window: window[0])
        free_space, window_pieces = (
            windows.pop(best_idx) if best_idx < len(windows) else (tier, [])
        )
        window_pieces.append(piece)
        insort(
            windows,
            (free_space - len(piece), window_pieces),
            key=lambda window: window[0],
        )
    return deque(windows)


def _pack_tier(
    pieces: list[Piece], tier: int, next_tier: int
) -> tuple[PackedWindows, list[Piece]]:
    """Pack one tier and return its full windows and the remaining pieces for the shorter tiers."""
    packed, pending = [], []
    for piece in pieces:
        while len(piece) > tier:
            full_window, piece = piece.cut(tier)
            packed.append((tier, [full_window]))
        pending.append(piece)
    pending.sort(key=len)
    split_idx = bisect_right(pending, next_tier, key=len)
    pending, windows = pending[:split_idx], _pack_best_fit(pending[split_idx:], tier)
    while windows:
        free_space, window_pieces = windows.popleft()
        while free_space and (pending or windows):
            # Once the shorter tiers are exhausted, redistribute the pieces of the emptiest window.
            pending = pending or sorted(windows.pop()[1], key=len)
            if num_fitting := bisect_right(pending, free_space, key=len):
                filler = pending.pop(num_fitting - 1)
            else:
                filler, remainder = pending.pop().cut(free_space)
                insort(pending, remainder, key=len)
            window_pieces.append(filler)
            free_space -= len(filler)
        if free_space:
            return packed, window_pieces
        packed.append((tier, window_pieces))
    return packed, pending


def pack_pieces(
    pieces: list[Piece], tiers: Sequence[int]
) -> tuple[PackedWindows, list[Piece]]:
    """Return full windows as ``(tier, pieces)`` pairs, plus leftover pieces that cannot fill the shortest tier."""
    packed: PackedWindows = []
    descending_tiers = sorted(tiers, reverse=True)
    for tier, next_tier in zip(descending_tiers, [*descending_tiers[1:], 0]):
        windows, pieces = _pack_tier(pieces, tier, next_tier)
        packed += windows
    return packed, pieces


def _build_sequence_batch(packed: PackedWindows, first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, (tier, window_pieces) in enumerate(packed, first_id):
        piece_metadata, offset = [], 0
        for piece in window_pieces:
            piece_metadata.append(
                (piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset)
            )
            offset += len(piece)
        cost = sum(len(piece) ** 2 for piece in window_pieces)
        ids = b"".join(piece.ids for piece in window_pieces)
        rows.append(
            dict(
                zip(
                    SEQUENCE_SCHEMA.names,
                    (sequence_id, tier, cost, piece_metadata, ids),
                )
            )
        )
    return pa.RecordBatch.from_pylist(rows, SEQUENCE_SCHEMA)


def pack_documents(
    docs: DataFrame, tokenizer: str, *, end_id: int, tiers: Sequence[int] = TIERS
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: ``sequence_id, tier, attention_cost, pieces, ids``.

    ``tokenizer`` is the definition from ``read_tokenizer``, and ``end_id`` is appended to each document. ``ids`` holds
    little-endian 32-bit token ids, and ``pieces`` maps them to their documents. Every token is in exactly one piece.
    A piece is split only to produce a full window or to fill a gap that no whole piece fits. All sequences are full,
    except at most one in the shortest tier per input partition.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many windows as needed. Rows with
    null or duplicate ids are packed too, and ties are broken by input order. Other columns are ignored. Empty
    input produces no rows.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("Tiers must be positive lengths")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        pending = []
        next_id = TaskContext.get().partitionId() << 32
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            encoder = encoder or BatchEncoder(broadcast_tokenizer.value)
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"].to_pylist())
            ):
                pending.append(
                    Piece(
                        doc_id, len(ids) // ID_BYTES + 1, 0, memoryview(ids + end_bytes)
                    )
                )
            packed, pending = pack_pieces(pending, tiers)
            yield _build_sequence_batch(packed, next_id)
            next_id += len(packed)
        if pending:
            yield _build_sequence_batch([(min(tiers), pending)], next_id)

    return (
        to_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))
    )


def balance_steps(
    sequences: DataFrame, *, workers: int = 8, tokens_per_worker: int = 2**14
) -> DataFrame:
    """Assign each sequence a training ``step`` (zero-based within its tier) and a ``worker``.

    Steps have the same token count across tiers, and only a tier's last step can be partial. Each step holds
    sequences of similar attention cost, assigned to workers in snake order to avoid stragglers. Ties are broken by
    ``sequence_id``. Each worker gets at least one sequence, even if it exceeds ``tokens_per_worker``.
    """
    sequences = materialize(sequences, "sequences")
    costs = sequences.select("sequence_id", "tier", "attention_cost")
    ranked = with_running_totals(
        costs,
        group_by=["tier"],
        order_by=["attention_cost", "sequence_id"],
        rank=F.lit(1),
    )
    sequences_per_step = (
        F.greatest(F.floor(tokens_per_worker / F.col("tier")), F.lit(1)) * workers
    )
    sequence_idx = F.col("rank_so_far") - 1
    cycle_position = sequence_idx % sequences_per_step % (2 * workers)
    assignments = ranked.select(
        "sequence_id",
        F.call_function("div", sequence_idx, sequences_per_step).alias("step"),
        F.least(cycle_position, 2 * workers - 1 - cycle_position)
        .cast("int")
        .alias("worker"),
    )
    return sequences.join(assignments, "sequence_id")

import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendmatch.llm import queries
from spendmatch.llm.packing import Piece, balance_steps, pack_documents, pack_pieces
from spendmatch.llm.tokenizer import BatchEncoder, read_tokenizer
from tests.llm.corpus import (
    make_edge_case_documents,
    make_documents_df,
    read_sample_rows,
    table,
)

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000"
FRAGMENTS = [
    *"aZé×÷日1.,'!-\x00🙂",
    *WHITESPACE_CHARS,
    "  ",
    "\n\n",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.TOKENIZER)


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    definition = read_tokenizer(request.param)
    return BatchEncoder(definition), Tokenizer.from_str(definition)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_pieces(lengths):
    return [
        Piece(doc_id, length, 0, memoryview(bytes(4 * length)))
        for doc_id, length in enumerate(lengths)
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode([text.encode() for text in texts])
    ]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_pre_tokenizer_treats_all_isalpha_chars_as_letters(definition):
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert (
        len(Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str(letters)) == 1
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_packing_fills_sequences_and_keeps_each_token_once(lengths):
    packed, remainder = pack_pieces(make_pieces(lengths), (8, 16, 32))
    assert (
        all(sum(map(len, sequence)) == tier for tier, sequence in packed)
        and sum(map(len, remainder)) < 8
    )
    pieces = remainder + [piece for _, sequence in packed for piece in sequence]
    tokens = sorted(
        (piece.doc_id, piece.start + pos)
        for piece in pieces
        for pos in range(len(piece))
    )
    assert all(pieces) and tokens == [
        (doc_id, pos) for doc_id, length in enumerate(lengths) for pos in range(length)
    ]


def test_packing_assigns_tiers_and_fills_gaps_with_short_documents():
    packed, remainder = pack_pieces(make_pieces([59, 5, 16, 4, 4]), (8, 16, 32))
    layout = [
        (tier, [(piece.doc_id, len(piece)) for piece in sequence])
        for tier, sequence in packed
    ]
    assert not remainder and layout == [
        (32, [(0, 32)]),
        (32, [(0, 27), (1, 5)]),
        (16, [(2, 16)]),
        (8, [(4, 4), (3, 4)]),
    ]


def test_edge_case_documents_round_trip_through_packing(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    actual = Counter()
    for sequence in pack_documents(
        make_documents_df(spark, make_edge_case_documents()), definition, end_id=1
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            len(ids) == sum(piece.length for piece in sequence.pieces) <= sequence.tier
        )
        for doc_id, start, length, total, offset in sequence.pieces:
            actual.update(
                (doc_id, total, pos, token)
                for pos, token in enumerate(ids[offset : offset + length], start)
            )
    documents = [
        (doc_id, [*reference_token_ids(tokenizer, text), 1])
        for doc_id, text in make_edge_case_documents()
    ]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in documents
        for token in enumerate(ids)
    )


def test_balance_steps_equalizes_tokens_per_step_and_cost_per_worker(spark):
    rows = [(n, 8 if n < 40 else 16, n // 2) for n in range(57)]
    sequences = table(spark, rows, "sequence_id long, tier int, attention_cost long")
    steps = defaultdict(lambda: defaultdict(list))
    for row in balance_steps(sequences, workers=2, tokens_per_worker=32).collect():
        steps[row.tier, row.step][row.worker].append(row.attention_cost)
    assert sorted(steps) == [(8, step) for step in range(5)] + [
        (16, step) for step in range(5)
    ]
    assert steps.pop((16, 4)) == {0: [28]}
    for (tier, _), workers in steps.items():
        assert len(workers[0]) == len(workers[1]) == 32 // tier and sum(
            workers[0]
        ) == sum(workers[1])


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_report(make_documents_df(spark, [])).isEmpty()


def test_query_covers_all_tokens_with_at_most_one_padded_sequence(
    spark, small_data, definition
):
    tokenizer = Tokenizer.from_str(definition)
    ids = {
        doc_id: np.array([*reference_token_ids(tokenizer, text), 1], "<u4")
        for doc_id, text in read_sample_rows(small_data)
    }
    pieces = queries.packed_pieces(spark, small_data).collect()
    tokens_by_doc = Counter()
    tokens_by_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            tokens_by_doc[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        tokens_by_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_by_sequence[piece.sequence_id]
        tokens_by_sequence[piece.sequence_id] += piece.length
    assert tokens_by_doc == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert (
        sum(length not in (512, 1024, 2048) for length in tokens_by_sequence.values())
        <= 1
    )

"""Tests that sequence packing places every token exactly once with little padding."""

import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from starcast.llm import queries
from starcast.llm.packing import assemble_sequences, first_fit, pack_documents
from starcast.llm.tokenizing import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


@pytest.mark.parametrize("count", [0, 1, 2, 64, 300])
def test_first_fit_matches_linear_scan(count):
    lengths = random.Random(count).choices(range(1, 51), k=count)
    bin_loads, expected = [0] * count, []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 50)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(first_fit(lengths, 50)) == expected


def test_packing_and_assembly_preserve_all_tokens_of_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(40)),
        "a " * 63,
        "a " * 64,
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "no id")]
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 64):
            chunk = ids[start : start + 64]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start, len(chunk), checksum, len(ids), chunk))

    encoder = queries.packing_encoder(spark)
    packed_df = pack_documents(
        documents(spark, rows), encoder, capacity=64, group_pieces=300
    )
    pieces = packed_df.collect()
    assert_same_rows((piece[:6] for piece in pieces), expected)
    lengths = get_sequence_lengths(pieces)
    assert max(lengths.values()) == 64
    assert len({sequence_id >> 32 for sequence_id in lengths}) > 1

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, -1).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[piece.offset :][: piece.length]
            == piece.ids
        )
    for sequence_id, sequence in sequences.items():
        assert (
            sum(sequence.lengths) == lengths[sequence_id] == 64 - sequence.ids.count(-1)
        )


def test_packing_query_needs_under_one_percent_padding(spark, medium):
    lengths = get_sequence_lengths(
        queries.packed_pieces(spark, medium).collect()
    ).values()
    assert max(lengths) == 2048
    assert sum(lengths) > 0.99 * 2048 * len(lengths)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(documents(spark, []), queries.packing_encoder(spark)).collect()
        == []
    )

"""Test tokenization against direct tokenizer calls, and packing against a sequential reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtide.llm import queries, tokens
from playtide.llm.packing import assemble_sequences, pack_pieces, plan_layout
from tests.llm.corpus import collect_by_doc_id, create_documents_df, random_text
from tests.support.compare import assert_same_rows
from tests.support.spark import create_df


def pack_sequentially(lengths, capacity):
    """Bin-pack pieces one at a time and return the sorted token counts of the sequences."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(placements):
    """Return sorted token counts from ``(sequence, offset, length)`` rows, asserting contiguity."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


@given(st.lists(st.integers(1, 30), max_size=80), st.integers(30, 70))
def test_layout_matches_sequential_packing(lengths, capacity):
    placements = [
        (
            slots.first_sequence + i,
            slots.offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_layout(Counter(lengths), capacity)
        for i in range(slots.n_sequences)
        for slot_index in range(slots.each)
    ]
    assert [length for *_, length in placements] == sorted(lengths)
    assert get_contiguous_loads(placements) == pack_sequentially(lengths, capacity)


def test_layout_size_is_bounded_for_large_corpus():
    rng = random.Random(4)
    histogram = {length: rng.randrange(1, 10**12) for length in range(1, 4097)}
    assert len(plan_layout(histogram, 4096)) < 10 * 4096


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_contain_token_ids_of_every_document(
    spark, tiny_tasks, monkeypatch, tokenizer_dir, name
):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 2000)
    rng = random.Random(10)
    texts = [random_text(rng, rng.randrange(30)) for _ in range(150)]
    texts += [None, "", " \n", "a " * 63, "a " * 64]
    texts += ["ΟΔΟΣ \N{COMBINING ACUTE ACCENT}e it 's\xa0x\x1cy <|endoftext|>z\0"]
    tokenizer_path = f"{tokenizer_dir}/{name}"
    packed_df = pack_pieces(
        tokens.tokenize_pieces(create_documents_df(spark, texts), tokenizer_path, 64),
        64,
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected_pieces(enumerate(texts), tokenizer_path, 64))
    assert max(map(len, sequences.values())) == 4 * 64


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_df(spark, "length long", [(5,), (length,)]), 10)


def test_query_matches_reference_on_sample(spark, sample_dir, tokenizer_dir):
    rows = collect_by_doc_id(
        queries.scan(spark, sample_dir, "documents"), "doc_id", "text"
    )
    pieces = list(
        expected_pieces(rows, f"{tokenizer_dir}/{queries.TOKENIZER_FILE}", 4096)
    )
    packed_df = queries.packed_documents(spark, sample_dir)
    expected = [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in pieces]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    loads = get_contiguous_loads(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert loads == pack_sequentially([piece[3] for piece in pieces], 4096)

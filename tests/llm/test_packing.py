"""Tests for tokenisation and sequence packing: lossless round trips and packing efficiency."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rollbook.llm import packing
from rollbook.llm.packing import (
    pack_into_windows,
    pack_pieces,
    build_padded_sequences,
    tokenise_and_chunk,
)
from rollbook.llm.queries import default_tokenizer_file
from rollbook.llm.tokens import TextEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, table


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    parts = [
        *map(chr, range(0x260)),
        *[" ", "  ", "\n", "'s", "the", "ing", "12", "..."] * 90,
    ]
    parts += ["<|endoftext|>", "\u2003", "\u3000", "\u00a0", "\u0085", "\uffff"] * 15
    parts += ["字", "я", "🙂"] * 15
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += ["ab" * 50_000, " " * 50_000 + "a"]
    ids, offsets = TextEncoder(path.read_text(encoding="utf-8")).encode(pa.array(texts))
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


def test_differencing_matches_textbook_example():
    windows = packing._partition_by_differencing(
        dict(enumerate([8, 7, 6, 5, 4])), num_windows=2
    )
    assert {load: sorted(items) for load, items in windows} == {
        14: [0, 2],
        16: [1, 3, 4],
    }


def test_windows_are_added_until_none_overflows():
    assert len(pack_into_windows([8, 7, 6, 5, 4], capacity=16)) == 2
    assert len(pack_into_windows([8, 7, 6, 5, 4], capacity=15)) == 3
    assert len(pack_into_windows([4] * 9, capacity=10)) == 5
    with pytest.raises(ValueError, match="between 0 and 10"):
        pack_into_windows([11], capacity=10)


def test_token_ids_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    rows = [(n, generate_text(rng, int(rng.expovariate(1 / 120)))) for n in range(600)]
    rows += [(600, generate_text(rng, 50_000)), *EDGE_CASE_ROWS]
    chunks_df = tokenise_and_chunk(
        make_documents_df(spark, rows), default_tokenizer_file()
    )
    packed_df = pack_pieces(chunks_df, pool_size=300)
    sequences = {
        row.sequence_id: row for row in build_padded_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, n, len(ids), ids[n : n + 2048]) for n in range(0, len(ids), 2048)
        )

    def read_token_ids(chunk):
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        return tuple(ids[chunk.offset : chunk.offset + chunk.length].tolist())

    actual = Counter(
        (c.doc_id, c.start, c.doc_tokens, read_token_ids(c))
        for c in packed_df.collect()
    )
    assert actual == expected
    assert all(
        len(row.ids) == 4 * 2048 and row.offsets[0] == 0 for row in sequences.values()
    )
    assert sum(row.num_tokens for row in sequences.values()) > 0.97 * 2048 * len(
        sequences
    )


def test_extra_columns_are_preserved_and_power_of_two_length_is_not_padded(spark):
    rows = [(3, b"aaaa" * 3, 99), (1, b"bbbb", None)]
    packed_df = pack_pieces(
        table(spark, rows, length=pa.int64(), ids=pa.binary(), offset=pa.int64())
    )
    assert {row.pool for row in packed_df.collect()} == {"clash"}
    assert sorted(build_padded_sequences(packed_df).first().ids) == sorted(
        b"aaaa" * 3 + b"bbbb"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenise_and_chunk(make_documents_df(spark, []), default_tokenizer_file())
        ).count()
        == 0
    )

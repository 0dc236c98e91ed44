"""Batch tokenisation that deduplicates words, encoding each distinct word once per batch."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from rollbook.llm import arrays

# The standard byte-level BPE pre-tokenisation pattern, and the bytes that its vocabularies map to
# their own code points. The remaining bytes map, in order, to code points starting at 256.
_PRETOKENISE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITE_SPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_FIRST_NON_LATIN_LEAD_BYTE = 0xC9
# Above this limit, tiktoken's running time can be quadratic in the word length.
_MAX_TYPICAL_WORD_LENGTH = 256
_SEPARATOR, _SEPARATOR_ID = "\uffff", 2**32 - 2


class TextEncoder:
    """Batch encoder that exactly matches a ``tokenizers`` definition, adding no special tokens.

    A plain byte-level BPE always starts a new token at a space before a word, so texts are split
    there and only distinct words are encoded. Latin-script words, whose characters are classified
    identically in all Unicode versions, use ``tiktoken`` with the same merges, which is three times
    faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._merger = _build_tiktoken_encoding(config)
        added_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._starts_word = np.full(256, self._merger is not None)
        self._starts_word[_WHITE_SPACE_LEAD_BYTES + added_lead_bytes] = False
        self._is_unusual = np.arange(256) >= _FIRST_NON_LATIN_LEAD_BYTE
        self._is_unusual[added_lead_bytes] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. Nulls are treated as empty."""
        data, offsets = arrays.unpack_binary_column(texts)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.pack_binary_column(data, boundaries).dictionary_encode()
        ids, starts = arrays.unpack_binary_column(
            self._ids_of(words.dictionary).take(words.indices), np.uint32
        )
        return ids, starts[np.searchsorted(boundaries, offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.unpack_binary_column(words)
        fallback_positions = np.flatnonzero(self._is_unusual[data])
        is_latin = np.diff(np.searchsorted(fallback_positions, offsets)) == 0
        use_tiktoken = (
            is_latin
            & (np.diff(offsets) <= _MAX_TYPICAL_WORD_LENGTH)
            & bool(self._merger)
        )
        parts = [
            self._merged(words.filter(use_tiktoken)),
            self._tokenised(words.filter(~use_tiktoken)),
        ]
        positions = np.where(
            use_tiktoken,
            np.cumsum(use_tiktoken),
            use_tiktoken.sum() + np.cumsum(~use_tiktoken),
        )
        return pa.concat_arrays(parts).take(positions - 1)

    def _merged(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return words
        text = _SEPARATOR.encode().join([*words.to_numpy(zero_copy_only=False), b""])
        ids = self._merger.encode_to_numpy(
            text.decode(errors="replace"), allowed_special="all"
        )
        ends = np.flatnonzero(ids == _SEPARATOR_ID)
        return arrays.pack_binary_column(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _tokenised(self, words: pa.Array) -> pa.Array:
        ids = [
            self._tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
            for word in words.to_pylist()
        ]
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return arrays.pack_binary_column(
            np.fromiter(chain.from_iterable(ids), np.uint32), offsets
        )


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Build a ``tiktoken`` encoding with the same merges as the tokenizer ``config``.

    Return None unless the tokenizer is a plain byte-level BPE with ids assigned in merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or "merges" not in model
        or model.get("dropout")
        or any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return None
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_byte = {256 + i: byte for i, byte in enumerate(non_printable_bytes)}
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*_PRINTABLE_BYTES, *to_byte]), *merged_tokens]
    ids = list(map(model["vocab"].get, tokens))
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_PRETOKENISE_PATTERN,
        mergeable_ranks=dict(
            zip((t.translate(to_byte).encode("latin-1") for t in tokens), ids)
        ),
        special_tokens={_SEPARATOR: _SEPARATOR_ID},
    )

"""Personal data (PII) detection using regexes and a conditional random field (CRF).

Regexes match PII with a fixed format. The CRF adds entities that can only be recognised from word
shape and context, such as names, street addresses, local phone numbers and credentials. Its
features, for each word and its neighbours, are the fine shape, the coarse shape and, if frequent
in the training data, the word itself. Each line is one sequence. Tagging is map-only and needs no
shuffle.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm import arrays, crf
from rollbook.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learnt": pa.bool_(),
        }
    )
)
_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
_MIN_OCCURRENCES = 4
_PUNCTUATION = b"\"'.,:;!?"
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_CHARACTER_CLASS = np.frombuffer(
    bytes.maketrans(
        (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"d" * 10 + b"X" * 26 + b"x" * (26 + 128),
    ),
    np.uint8,
)


class _TokenisedLines:
    """A batch of texts tokenised into lines of words, with features for each distinct word."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = arrays.unpack_binary_column(texts)
        self.words = arrays.split_words(self.data, self.text_offsets)
        line_starts = np.searchsorted(
            self.words.starts, np.flatnonzero(self.data == 0x0A)
        )
        self.offsets = np.union1d(line_starts, self.words.offsets)
        self._continuations = np.flatnonzero(self.data >> 6 == 2)

        vocab_bytes, offsets = arrays.unpack_binary_column(self.words.vocabulary)
        self.word_ends = self.words.starts + np.diff(offsets)[self.words.codes]
        classes = _CHARACTER_CLASS[vocab_bytes]
        classes[:-1][(vocab_bytes[:-1] == 0xC3) & (vocab_bytes[1:] < 0x9F)] = ord("X")
        shapes = arrays.pack_binary_column(classes, offsets).dictionary_encode()
        distinct_shapes = shapes.dictionary.to_pylist()
        is_word_byte = ~np.isin(vocab_bytes, list(_PUNCTUATION))
        self.traits = [
            pa.array(map(_fine_shape, distinct_shapes), pa.binary()).take(
                shapes.indices
            ),
            pa.array(map(_coarse_shape, distinct_shapes), pa.binary()).take(
                shapes.indices
            ),
            arrays.pack_binary_column(
                _LOWER_CASE[vocab_bytes[is_word_byte]],
                arrays.lengths_to_offsets(is_word_byte)[offsets],
            ),
        ]

    def trait_numbers(self, feature_vocabs: list[pa.Array]) -> np.ndarray:
        """Return the feature ids of each distinct word, plus a last row for the padding token."""
        base_ids = arrays.lengths_to_offsets(
            np.array([len(vocab) + 2 for vocab in feature_vocabs])
        )
        columns = [
            np.append(pc.index_in(values, vocab).fill_null(len(vocab)), len(vocab) + 1)
            + base_id
            for values, vocab, base_id in zip(self.traits, feature_vocabs, base_ids)
        ]
        return np.column_stack(columns)

    def contexts(self) -> Iterator[np.ndarray]:
        """Yield, for each context offset, the vocabulary id at that offset from every word.

        From its third consecutive occurrence a word is replaced by the padding used at line
        boundaries. Otherwise a small bias in that word's weights would accumulate over the run.
        """
        codes = self.words.codes
        pad_width = max(map(abs, _CONTEXT_OFFSETS))
        positions = np.arange(len(codes)) + pad_width * (
            arrays.offsets_to_parent_indices(self.offsets) + 1
        )
        padded = np.full(len(positions) + pad_width * len(self.offsets), -1, np.int32)
        padded[positions] = codes
        padded[
            positions[2:][(codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2])]
        ] = -1
        return (padded[positions + offset] for offset in _CONTEXT_OFFSETS)

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)


def _fine_shape(classes: bytes) -> bytes:
    """Truncate runs of lowercase letters to one, uppercase letters to two and digits to five."""
    return re.sub(rb"(x)x+|(XX)X+|(d{5})d+", rb"\1\2\3", classes)


def _coarse_shape(classes: bytes) -> bytes:
    """Return the distinct character classes followed by a log-scale length bucket."""
    stripped = classes.strip(_PUNCTUATION)
    return bytes(sorted(set(stripped))) + b"%d" % min(len(stripped).bit_length(), 5)


class PersonalDataModel(NamedTuple):
    """A fitted CRF. Label 0 is non-PII text, and label ``n`` is ``kinds[n - 1]``."""

    kinds: list[str]
    known_traits: list[pa.Array]
    weights: np.ndarray  # indexed by context position, feature and label
    transitions: np.ndarray

    def spans(self, text: Column | str = "text") -> Column:
        """Return the PII spans (``kind``, ``start``, ``end``, ``learnt``) found in the full text.

        Offsets are in code points, with ``end`` exclusive. Spans are sorted by start, then by kind.
        All regex matches are kept and may overlap; a CRF span (``learnt``) is added only if it
        overlaps none of them. Null or empty text has no spans, and identical texts get identical
        spans. The result is a column expression, so rows and other columns are unaffected.
        """

        @arrow_udf(from_arrow_type(_SPANS_TYPE))
        def personal_spans(texts: pa.Array) -> pa.Array:
            spans_by_text = [
                spans
                for chunk in arrays.iter_text_slices(texts)
                for spans in self._find(chunk)
            ]
            return pa.array(spans_by_text, _SPANS_TYPE)

        # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each reference.
        return personal_spans.asNondeterministic()(text)

    def _find(self, texts: pa.Array) -> Iterator[list[tuple[str, int, int, bool]]]:
        lines = _TokenisedLines(texts)
        crf_spans = [[] for _ in range(len(texts))]
        for text_index, span in self._tagged(lines):
            crf_spans[text_index].append(span)

        data, offsets = lines.data, lines.text_offsets
        trigger_positions = np.flatnonzero(
            (data == ord("@")) | (data >= ord("0")) & (data <= ord("9"))
        )
        for text_index, num_triggers in enumerate(
            np.diff(np.searchsorted(trigger_positions, offsets)).tolist()
        ):
            text = data[offsets[text_index] : offsets[text_index + 1]]
            pattern_spans = (
                find_pattern_spans(text.tobytes().decode(errors="replace"))
                if num_triggers
                else []
            )
            yield _merge_spans(pattern_spans, crf_spans[text_index])

    def _tagged(
        self, lines: _TokenisedLines
    ) -> Iterator[tuple[int, tuple[str, int, int]]]:
        """Yield ``(text_index, span)`` for each predicted entity, stripped of outer punctuation."""
        feature_ids = lines.trait_numbers(self.known_traits)
        emissions = sum(
            sum(weights.take(column, axis=0) for column in feature_ids.T).take(
                word_ids, axis=0
            )
            for weights, word_ids in zip(self.weights, lines.contexts())
        )
        labels = crf.viterbi(emissions, self.transitions, lines.offsets)
        run_offsets = arrays.find_run_offsets(
            labels, arrays.offsets_to_parent_indices(lines.offsets)
        )
        for run in np.flatnonzero(labels[run_offsets[:-1]]):
            start = lines.words.starts[run_offsets[run]]
            end = lines.word_ends[run_offsets[run + 1] - 1]
            entity = lines.data[start:end].tobytes()
            trimmed_bounds = end - len(entity.lstrip(_PUNCTUATION)), start + len(
                entity.rstrip(_PUNCTUATION)
            )
            text_index = np.searchsorted(lines.text_offsets, start, "right") - 1
            text_start, start, end = lines.code_points(
                np.array([lines.text_offsets[text_index], *trimmed_bounds])
            )
            if start < end:
                yield text_index, (
                    self.kinds[labels[run_offsets[run]] - 1],
                    start - text_start,
                    end - text_start,
                )


def _merge_spans(
    pattern_spans: list[tuple], crf_spans: list[tuple]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = sorted(
        pattern_spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0]))
    )
    starts = [start for _, start, _ in pattern_spans]
    max_ends = [0, *accumulate((end for *_, end in pattern_spans), max)]
    non_overlapping = [
        (*span, True)
        for span in crf_spans
        if max_ends[bisect_left(starts, span[2])] <= span[1]
    ]
    return sorted(
        [(*span, False) for span in pattern_spans] + non_overlapping,
        key=lambda span: span[1],
    )


def fit_personal_data(
    labelled: DataFrame, *, max_examples: int = 10_000
) -> PersonalDataModel:
    """Train on short texts (``text``) annotated with ``spans`` (``kind``, ``start``, ``end``).

    Up to ``max_examples`` rows are sampled by text hash and fitted in memory on the driver. Null
    ``spans`` are treated as empty, and spans with null fields are ignored. If there are no labelled
    spans, the model returns only regex matches.
    """
    sample = (
        labelled.select("text", "spans").orderBy(xxhash64("text")).limit(max_examples)
    )
    examples = sample.toArrow()
    lines = _TokenisedLines(examples["text"])
    text_starts = lines.code_points(lines.text_offsets)
    labelled_spans = [
        (span["kind"], text_start + span["start"], text_start + span["end"])
        for text_start, spans in zip(text_starts, examples["spans"].to_pylist())
        for span in spans or []
        if span and None not in (span["kind"], span["start"], span["end"])
    ]
    kinds = sorted({kind for kind, _, _ in labelled_spans})
    starts = lines.code_points(lines.words.starts)
    ends = lines.code_points(lines.word_ends)
    labels = np.zeros(len(starts), np.int64)
    for kind, start, end in labelled_spans:
        labels[ends.searchsorted(start, "right") : starts.searchsorted(end)] = (
            kinds.index(kind) + 1
        )

    feature_vocabs = []
    for feature in lines.traits:
        values, counts = feature.take(lines.words.codes).value_counts().flatten()
        feature_vocabs.append(values.filter(pc.greater_equal(counts, _MIN_OCCURRENCES)))
    feature_ids = lines.trait_numbers(feature_vocabs)
    num_features = int(feature_ids.max()) + 1
    features = np.hstack(
        [
            feature_ids[word_ids] + i * num_features
            for i, word_ids in enumerate(lines.contexts())
        ]
    )
    shape = len(_CONTEXT_OFFSETS) * num_features, len(kinds) + 1
    weights, transitions = crf.fit(features, labels, lines.offsets, shape)
    context_weights = weights.reshape(len(_CONTEXT_OFFSETS), num_features, -1)
    return PersonalDataModel(
        kinds, feature_vocabs, context_weights.astype("f4"), transitions.astype("f4")
    )

"""BIO (begin, inside, outside) tagging of secrets with a conditional random field (CRF).

A token's features cover its own shape, the shapes of its neighbours, the surrounding words, the
contiguous run of characters that contains it, and the file type.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf, viterbi
from tallyhouse.llm.secret_examples import Example
from tallyhouse.llm.spans import Span
from tallyhouse.llm.words import (
    DIGIT,
    NUM_LENGTH_BUCKETS,
    LOWER,
    NUM_SHAPES,
    UPPER,
    Tokens,
    bucketize_lengths,
    split_tokens,
)

_VOCAB_SIZE = 2000
_MIN_WORD_COUNT = 5
_EXTENSION_BUCKETS = 64
_CHAR_CLASS_MASK = LOWER | UPPER | DIGIT
_NUM_COARSE_SHAPES = (_CHAR_CLASS_MASK + 1) * NUM_LENGTH_BUCKETS
_NUM_TRANSITION_BUCKETS = 6
# Padding between texts. No feature template has a larger offset, so features cannot leak across texts.
_GAP_LENGTH = 4


def _file_content_flags(texts: pa.Array, tokens: Tokens) -> np.ndarray:
    """Return three bit flags per text: has a private key, has a certificate or public key, is punctuation-heavy."""
    has_key, has_certificate = (
        pc.match_substring_regex(texts, pem_marker).to_numpy(zero_copy_only=False)
        for pem_marker in ("PRIVATE KEY-----", "(CERTIFICATE|PUBLIC KEY)-----")
    )
    punctuation_counts = np.bincount(
        tokens.owners[tokens.traits == 0], minlength=len(texts)
    )
    return (
        4 * has_key
        + 2 * has_certificate
        + (3 * punctuation_counts > np.diff(tokens.bounds))
    )


def _char_class_transitions(tokens: Tokens) -> np.ndarray:
    """Bucket each token's rate of transitions between lowercase, uppercase and digits, which is high for random strings."""
    char_classes = tokens.byte_traits & _CHAR_CLASS_MASK
    transitions = np.flatnonzero(
        (char_classes[1:] != char_classes[:-1])
        & (char_classes[1:] > 0)
        & (char_classes[:-1] > 0)
    )
    counts = np.bincount(
        np.searchsorted(tokens.ends, transitions, "right"), minlength=len(tokens.starts)
    )
    return np.minimum(
        np.ceil(8 * counts / tokens.lengths), _NUM_TRANSITION_BUCKETS - 1
    ).astype(np.int64)


class _TokenSequence:
    """Tokens of several texts in one sequence, with padding between texts. ``places`` holds each token's position."""

    def __init__(self, texts: pa.Array, paths: Sequence[str], known_words: np.ndarray):
        self.tokens = tokens = split_tokens(texts)
        self.places = np.arange(len(tokens.starts)) + _GAP_LENGTH * tokens.owners
        self.is_gap = np.ones(len(tokens.starts) + _GAP_LENGTH * len(texts), bool)
        self.is_gap[self.places] = False
        self.templates, self.feature_count = [], 0

        continues_run = np.zeros(len(tokens.starts), bool)
        continues_run[1:] = (tokens.starts[1:] == tokens.ends[:-1]) & (
            tokens.owners[1:] == tokens.owners[:-1]
        )
        run_starts = np.flatnonzero(~continues_run)
        run_token_counts = np.diff(run_starts, append=len(continues_run))
        run_lengths = (
            tokens.ends[run_starts + run_token_counts - 1] - tokens.starts[run_starts]
        )
        run_char_classes = (
            np.bitwise_or.reduceat(tokens.traits, run_starts) & _CHAR_CLASS_MASK
        )
        run_shapes = np.repeat(
            run_char_classes * NUM_LENGTH_BUCKETS + bucketize_lengths(run_lengths),
            run_token_counts,
        )
        coarse_shapes = (
            tokens.traits & _CHAR_CLASS_MASK
        ) * NUM_LENGTH_BUCKETS + bucketize_lengths(tokens.lengths)
        extensions = [
            path.rpartition(".")[2].lower() if "." in path else "" for path in paths
        ]
        extension_buckets = np.array(
            [
                zlib.crc32(extension.encode()) % _EXTENSION_BUCKETS
                for extension in extensions
            ]
        )

        self._add(2 * tokens.shapes() + continues_run, 2 * NUM_SHAPES, range(-2, 3))
        self._add(
            pd.Index(known_words).get_indexer(tokens.hashes()) + 1,
            len(known_words) + 1,
            range(-_GAP_LENGTH, 2),
        )
        self._add(
            coarse_shapes * _NUM_TRANSITION_BUCKETS + _char_class_transitions(tokens),
            _NUM_COARSE_SHAPES * _NUM_TRANSITION_BUCKETS,
            [0],
        )
        self._add(
            4 * run_shapes + 2 * (tokens.traits == 0) + continues_run,
            4 * _NUM_COARSE_SHAPES,
            [0],
        )
        self._add(
            run_shapes * 8 + _file_content_flags(texts, tokens)[tokens.owners],
            _NUM_COARSE_SHAPES * 8,
            [0],
        )
        self._add(extension_buckets[tokens.owners], _EXTENSION_BUCKETS, [0])
        self._add(continues_run, 2, [0, 1])

    def _add(
        self, values: np.ndarray, cardinality: int, offsets: Sequence[int]
    ) -> None:
        """Add one feature template per offset. ``values`` must be below ``cardinality``, which is the padding value."""
        padded_values = np.full(len(self.is_gap) + 2 * _GAP_LENGTH, cardinality)
        padded_values[_GAP_LENGTH:][self.places] = values
        for offset in offsets:
            self.templates.append(
                self.feature_count
                + padded_values[_GAP_LENGTH + offset :][: len(self.is_gap)]
            )
            self.feature_count += cardinality + 1


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF and its vocabulary of word hashes, about 200 KB in total."""

    known_words: np.ndarray
    model: LinearChainCRF

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> SecretTagger:
        """Train on labelled examples. A token is labelled as part of a secret if it starts inside the secret's span."""
        texts = pa.array([example.text for example in examples], pa.string())
        word_hashes, counts = np.unique(
            split_tokens(texts).hashes(), return_counts=True
        )
        top_indices = np.argsort(-counts, kind="stable")[:_VOCAB_SIZE]
        known_words = word_hashes[top_indices[counts[top_indices] >= _MIN_WORD_COUNT]]
        sequence = _TokenSequence(
            texts, [example.path for example in examples], known_words
        )
        tags = np.full(len(sequence.is_gap), OUTSIDE)
        for example, text_offset in zip(examples, sequence.tokens.text_bounds):
            for secret in example.secrets:
                byte_offsets = [
                    text_offset + len(example.text[:char_offset].encode())
                    for char_offset in secret
                ]
                positions = sequence.places[
                    slice(*np.searchsorted(sequence.tokens.starts, byte_offsets))
                ]
                tags[positions[:1]], tags[positions[1:]] = BEGIN, INSIDE
        return cls(
            known_words,
            fit_crf(sequence.templates, sequence.is_gap, tags, sequence.feature_count),
        )

    def tag(self, texts: pa.Array, paths: Sequence[str]) -> list[list[Span]]:
        """Return the secrets found in each text by Viterbi decoding, as spans of kind ``tagged``.

        A span's score is its probability against the alternative of tagging all its tokens ``OUTSIDE``.
        """
        sequence = _TokenSequence(texts, paths, self.known_words)
        scores = self.model.scores(sequence.templates, sequence.is_gap)
        tokens = sequence.tokens
        tags = viterbi(scores, self.model.transitions)
        spans_by_text = [[] for _ in range(len(texts))]
        if not tags.any():
            return spans_by_text

        tagged_indices = np.flatnonzero(tags[sequence.places])
        positions = sequence.places[tagged_indices]
        transition_scores = (
            self.model.transitions - self.model.transitions[OUTSIDE, OUTSIDE]
        )
        is_span_start = (tags[positions] == BEGIN) | (tags[positions - 1] == OUTSIDE)
        token_scores = (
            scores[positions, tags[positions] - 1]
            + transition_scores[
                np.where(is_span_start, OUTSIDE, tags[positions - 1]), tags[positions]
            ]
        )
        continuation_bytes = np.flatnonzero(tokens.data & 0xC0 == 0x80)
        for span_start, span_stop in pairwise(
            [*np.flatnonzero(is_span_start), len(tagged_indices)]
        ):
            first_token = tagged_indices[span_start]
            last_token = tagged_indices[span_stop - 1]
            byte_offsets = np.array(
                [
                    tokens.text_bounds[tokens.owners[first_token]],
                    tokens.starts[first_token],
                    tokens.ends[last_token],
                ]
            )
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            ).tolist()
            log_odds = (
                token_scores[span_start:span_stop].sum()
                + transition_scores[tags[sequence.places[last_token]], OUTSIDE]
            )
            score = round(float(1 + np.tanh(log_odds / 2)) / 2, 2)
            spans_by_text[tokens.owners[first_token]].append(
                Span("tagged", start - text_start, end - text_start, score)
            )
        return spans_by_text

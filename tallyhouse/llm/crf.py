"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging (Lafferty et al., 2001).

A sequence is described by feature *templates*: arrays that hold one feature index per position. Weights
and scores are relative to the outside tag, so they have one column for begin and one for inside.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
_NUM_TAGS = 3
_FORBIDDEN_SCORE = -1e4
_WINDOW, _WINDOWS_PER_STEP = 64, 64


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: per-feature ``weights`` and ``transitions`` scores indexed by ``[from_tag, to_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, templates: Sequence[np.ndarray], is_gap: np.ndarray) -> np.ndarray:
        """Return the begin and inside emission scores per position. Gaps between texts are forced to outside."""
        scores = self.weights.take(templates[0], axis=0)
        for features in templates[1:]:
            scores += self.weights.take(features, axis=0)
        scores[is_gap] = _FORBIDDEN_SCORE
        return scores


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence, assuming an outside tag before the start and after the end.

    The recurrence is associative, so adjacent segments are merged pairwise instead of scanning position
    by position (Hassan et al., 2021). ``best[i, j, s]`` is the score of the best path through segment ``s``,
    from tag ``i`` before it to tag ``j`` at its end. The number of array operations is logarithmic in the
    sequence length.
    """
    # Make outside-to-outside score 0, which keeps the sums small enough for single precision.
    transitions = (transitions - transitions[OUTSIDE, OUTSIDE]).astype(np.float32)
    exit_transitions = (
        transitions + np.array([0, _FORBIDDEN_SCORE, _FORBIDDEN_SCORE], np.float32)
    )[:, :, None]
    best = np.repeat(transitions[:, :, None], len(scores) + 1, axis=2)
    best[:, BEGIN:, :-1] += np.ascontiguousarray(scores.T)
    levels = []
    while best.shape[2] > 1:
        if best.shape[2] % 2:
            best[:, BEGIN:, -1] += _FORBIDDEN_SCORE
            best = np.concatenate((best, exit_transitions), axis=2)
        left = np.ascontiguousarray(best[:, :, 0::2])
        right = np.ascontiguousarray(best[:, :, 1::2])
        levels.append((left, right))
        best = left[:, OUTSIDE, None] + right[OUTSIDE]
        for tag in (BEGIN, INSIDE):
            np.maximum(best, left[:, tag, None] + right[tag], out=best)

    tags = np.full(1, OUTSIDE)
    for left, right in reversed(levels):
        end_tags = tags[: left.shape[2]]
        prev_tags = np.concatenate(([OUTSIDE], end_tags[:-1]))
        mid_scores = left[OUTSIDE] + right[:, OUTSIDE]
        tagged = np.flatnonzero(prev_tags | end_tags)
        mid_scores[:, tagged] = (
            left[prev_tags[tagged], :, tagged].T + right[:, end_tags[tagged], tagged]
        )
        tags = np.zeros(2 * len(end_tags), np.int64)
        tags[1::2] = end_tags
        tagged_mids = np.flatnonzero(
            np.maximum(mid_scores[BEGIN], mid_scores[INSIDE]) > mid_scores[OUTSIDE]
        )
        tags[2 * tagged_mids] = mid_scores[:, tagged_mids].argmax(axis=0)
    return tags[: len(scores)]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, prev_tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over ``scores[position, window]``, given the tag before each window in ``prev_tags``.

    Returns the marginal probability of each tag at each position, and the expected count of each transition.
    """
    all_scores = np.concatenate((np.zeros((*scores.shape[:2], 1)), scores), axis=2)
    emissions = np.exp(all_scores - all_scores.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions.astype(float))
    forward = np.empty((len(emissions) + 1, *emissions.shape[1:]))
    backward = np.ones_like(emissions)
    forward[0] = np.eye(_NUM_TAGS)[prev_tags]
    for position in range(len(emissions)):
        predicted = forward[position] @ exp_transitions
        emissions[position] /= (predicted * emissions[position]).sum(
            axis=1, keepdims=True
        )
        forward[position + 1] = predicted * emissions[position]
    for position in range(len(emissions) - 1, 0, -1):
        backward[position - 1] = (
            emissions[position] * backward[position]
        ) @ exp_transitions.T
    expected_counts = exp_transitions * (
        forward[:-1].reshape(-1, _NUM_TAGS).T
        @ (emissions * backward).reshape(-1, _NUM_TAGS)
    )
    return forward[1:] * backward, expected_counts


def fit_crf(
    templates: Sequence[np.ndarray],
    is_gap: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    steps: int = 500,
    learning_rate: float = 0.3,
    weight_decay: float = 0.005,
) -> LinearChainCRF:
    """Fit a CRF with AdaGrad by maximising the L2-regularised conditional log-likelihood of ``tags``.

    The penalty is ``weight_decay`` times half the sum of the squared weights. Each step uses a mini-batch
    of 64 windows of 64 positions, conditioned on the true tag before each window.
    """
    model = LinearChainCRF(
        np.zeros((feature_count, _NUM_TAGS - 1), np.float32),
        np.zeros((_NUM_TAGS, _NUM_TAGS), np.float32),
    )
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(param) for param in parameters]
    rng = np.random.default_rng(0)
    for _ in range(steps):
        positions = (
            rng.integers(len(tags), size=_WINDOWS_PER_STEP)
            + np.arange(_WINDOW)[:, None]
        ) % len(tags)
        features, labels, prev_tags = (
            [template[positions] for template in templates],
            tags[positions],
            tags[positions - 1],
        )
        marginals, expected_counts = compute_marginals(
            model.scores(features, is_gap[positions]), model.transitions, prev_tags[0]
        )
        errors = (
            (marginals - np.eye(_NUM_TAGS)[labels]).reshape(-1, _NUM_TAGS).T[BEGIN:]
        )
        feature_ids = np.concatenate(features, axis=None)
        gradients = (
            np.column_stack(
                [
                    np.bincount(
                        feature_ids, np.tile(error, len(features)), feature_count
                    )
                    for error in errors
                ]
            ),
            expected_counts
            - np.bincount(
                (prev_tags * _NUM_TAGS + labels).ravel(), minlength=_NUM_TAGS**2
            ).reshape(_NUM_TAGS, _NUM_TAGS),
        )
        for param, accumulator, gradient in zip(parameters, accumulators, gradients):
            gradient += weight_decay * param
            accumulator += gradient**2
            param -= learning_rate * gradient / np.sqrt(accumulator)
    return model

"""A linear-chain conditional random field (CRF) over BIO (begin, inside, outside) tags.

Emissions have shape (position, tag, sequence), and ``transitions[a, b]`` scores the transition from tag a to tag b.
"""

from collections.abc import Iterable

import numpy as np

from newsweir.llm.arrays import change_mask
from newsweir.llm.pii.rules import KINDS, Span

OUTSIDE = 0
N_TAGS = 1 + 2 * len(KINDS)


def to_tags(spans: Iterable[Span], length: int) -> np.ndarray:
    """Encode spans as BIO tags: odd for begin, the next even number for inside. Spans may extend past either end."""
    tags = np.full(length, OUTSIDE)
    for kind, start, end in spans:
        tags[max(start, 0) : max(end, 0)] = 2 * KINDS.index(kind) + 2
        if 0 <= start < min(length, end):
            tags[start] -= 1
    return tags


def to_spans(tags: np.ndarray) -> list[Span]:
    """Decode a sequence of BIO tags into spans."""
    kinds = (tags + 1) // 2
    starts = np.flatnonzero(change_mask(kinds) | (tags % 2 == 1)).tolist()
    return [
        Span(KINDS[kinds[start] - 1], start, end)
        for start, end in zip(starts, [*starts[1:], len(tags)])
        if kinds[start]
    ]


def best_path_has_span(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return whether each sequence's best path contains a span, using the Viterbi algorithm without backtracking."""
    best_scores = emissions[0]
    outside_score = emissions[0, OUTSIDE]
    for scores in emissions[1:]:
        best_scores = (best_scores[:, None] + transitions[:, :, None]).max(
            axis=0
        ) + scores
        outside_score = outside_score + transitions[OUTSIDE, OUTSIDE] + scores[OUTSIDE]
    return best_scores.max(axis=0) > outside_score


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag paths, with shape (position, sequence)."""
    best_scores = emissions.astype(np.float64)
    for t in range(1, len(best_scores)):
        best_scores[t] += (best_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(best_scores), best_scores.shape[2]), np.int64)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for t in reversed(range(len(best_scores) - 1)):
        tags[t] = (best_scores[t] + transitions[:, tags[t + 1]]).argmax(axis=0)
    return tags


def loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its emission and transition gradients (forward-backward)."""
    shifted = emissions.astype(np.float64) - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    scales = np.empty((len(exp_emissions), 1, exp_emissions.shape[2]))
    for t in range(len(exp_emissions)):
        unscaled = exp_emissions[t] * (exp_transitions.T @ forward[t - 1] if t else 1)
        scales[t] = unscaled.sum(axis=0)
        forward[t] = unscaled / scales[t]
    exp_emissions /= scales
    for t in reversed(range(1, len(exp_emissions))):
        backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])

    one_hot = tags[:, None] == np.arange(len(transitions))[:, None]
    observed = np.bincount(
        (tags[:-1] * len(exp_transitions) + tags[1:]).ravel(),
        minlength=exp_transitions.size,
    ).reshape(exp_transitions.shape)
    expected = exp_transitions * np.tensordot(
        forward[:-1], exp_emissions[1:] * backward[1:], axes=([0, 2], [0, 2])
    )
    loss = (
        np.log(scales).sum() - shifted[one_hot].sum() - (observed * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(emissions.dtype),
        (expected - observed).astype(emissions.dtype),
    )

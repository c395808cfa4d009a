"""Streaming Viterbi segmentation of text into subword pieces from a vocabulary."""

from __future__ import annotations

import math
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

IMPOSSIBLE = -math.inf
# Out-of-vocabulary characters score this much below the lowest-scoring piece of a unigram vocabulary.
UNKNOWN_PENALTY = 10.0

# Transition score for (previous piece, next piece). The previous piece is empty at the start of the text.
Step = Callable[[str, str], float]


class _Boundary:
    """A lattice node between two characters, holding the last piece and backpointer of the best path to it."""

    __slots__ = ("score", "piece", "previous", "following", "is_open")

    def __init__(self, score: float, piece: str, previous: _Boundary | None) -> None:
        self.score = score
        self.piece = piece
        self.previous = previous
        self.following: list[_Boundary] = []
        self.is_open = True


def stream_pieces(
    characters: Iterable[str],
    pieces: Container[str],
    prefixes: Container[str],
    score_transition: Step,
) -> Iterator[str]:
    """Yield the best segmentation into pieces and single characters, emitting each as soon as it is final.

    `prefixes` holds the proper prefixes of the pieces. The window tracks boundaries that start a partial match,
    so it is never longer than the longest piece. When a boundary leaves the window, dead-end paths are pruned.
    Once all surviving paths share a boundary, the pieces before it are emitted and released. Ties go to the
    path with the longer last piece.
    """
    root = latest = _Boundary(0.0, "", None)
    window = [("", root)]
    for character in characters:
        best_score = IMPOSSIBLE
        best_edge = (character, latest)
        next_window = []
        closed = []
        for candidate, boundary in window:
            candidate += character
            if candidate in pieces or boundary is latest:
                score = boundary.score + score_transition(boundary.piece, candidate)
                if score > best_score:
                    best_score = score
                    best_edge = (candidate, boundary)
            if candidate in prefixes:
                next_window.append((candidate, boundary))
            else:
                closed.append(boundary)
        latest = _Boundary(best_score, *best_edge)
        latest.previous.following.append(latest)
        next_window.append(("", latest))
        window = next_window

        for boundary in closed:
            boundary.is_open = False
            while not boundary.following and not boundary.is_open:
                boundary.previous.following.remove(boundary)
                boundary = boundary.previous
        while not root.is_open and len(root.following) == 1:
            root = root.following[0]
            root.previous = None
            yield root.piece

    remaining = []
    while latest is not root:
        remaining.append(latest.piece)
        latest = latest.previous
    yield from reversed(remaining)


def unigram_step(scores: Mapping[str, float]) -> Step:
    """Build a transition scorer for a unigram vocabulary, whose scores are log-probabilities."""
    unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
    return lambda _, piece: scores.get(piece, unknown_score)


def merge_step(scores: Mapping[str, float], cache_size: int = 1 << 18) -> Step:
    """Build a transition scorer for a byte-pair encoding (BPE) vocabulary, whose scores are non-additive merge ranks.

    A sequence is valid BPE output if and only if re-encoding each adjacent pair on its own returns that pair.
    Rejecting all other transitions leaves one path, which has the ids that the vocabulary's models were trained on.
    """

    def apply_merges(text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            ranks = [
                scores.get(left + right, IMPOSSIBLE) for left, right in pairwise(parts)
            ]
            if max(ranks) == IMPOSSIBLE:
                break
            idx = ranks.index(max(ranks))
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts

    @lru_cache(maxsize=cache_size)
    def score_transition(previous: str, piece: str) -> float:
        return (
            0.0
            if apply_merges(previous + piece)
            == ([previous, piece] if previous else [piece])
            else IMPOSSIBLE
        )

    return score_transition

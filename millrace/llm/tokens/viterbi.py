"""Segment text into vocabulary pieces with a streaming Viterbi search.

The search keeps one backpointer per character boundary, and only for boundaries that are not yet
final. A future piece can only start at one of the last few boundaries, limited by the length of the
longest piece. Once the best paths to all of those converge at one boundary, the pieces before it
are final, so they are emitted and dropped from the buffer.

A unigram vocabulary scores a path by the sum of its pieces' log probabilities. A BPE vocabulary has
merge ranks instead, which cannot be meaningfully summed. However, a path is the BPE encoding if and
only if each adjacent pair of pieces is the encoding of its own text (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Allowing only such transitions leaves one path to each
boundary, so the same search produces the same ids as applying the merges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from sys import intern

# Unknown characters score this much below the least likely piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_STEPS = 1 << 18


class StreamingViterbi:
    """Finds the best segmentation under `scores`: log probabilities, or BPE priorities if `merged`."""

    def __init__(self, scores: Mapping[str, float], *, merged: bool):
        prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._advance = _BoundedCache(
            partial(_advance, scores, prefixes, unknown_score)
        )
        self._may_follow = _BoundedCache(partial(_may_follow, scores))
        self._merged = merged
        self._longest = max(map(len, scores))

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces on the best path. Out-of-vocabulary characters are yielded individually.

        Ties are broken in favour of the path with the longer last piece.
        """
        advance = self._advance
        may_follow = self._may_follow
        is_bpe = self._merged
        # Last piece and score of the best path to each boundary since the last convergence point.
        backpointers, path_scores = [""], [0.0]
        suffix = ""
        for character in characters:
            suffix, candidates = advance[suffix, character]
            best_score = -math.inf
            for piece, length, score in candidates:
                if is_bpe:
                    if may_follow[backpointers[-length], piece]:
                        best_piece = piece
                        break
                elif (path_score := path_scores[-length] + score) > best_score:
                    best_piece, best_score = piece, path_score
            backpointers.append(best_piece)
            path_scores.append(best_score)
            if len(backpointers) > self._longest and (
                boundary := _find_convergence_point(backpointers, len(suffix))
            ):
                yield from _backtrack(backpointers, boundary)
                del backpointers[:boundary], path_scores[:boundary]
        yield from _backtrack(backpointers, len(backpointers) - 1)


class _BoundedCache(dict):
    """Caches a function's results by argument tuple, and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, args: tuple) -> object:
        if len(self) >= _MAX_CACHED_STEPS:
            self.clear()
        return self.setdefault(args, self._compute(*args))


def _advance(
    scores: Mapping[str, float], prefixes: set[str], unknown_score: float, *parts: str
) -> tuple[str, tuple[tuple[str, int, float], ...]]:
    """Return the text's longest suffix that is a prefix of a piece, and the pieces ending the text."""
    text = "".join(parts)
    suffixes = [intern(text[start:]) for start in range(len(text) + 1)]
    pieces = [suffix for suffix in suffixes if suffix in scores or len(suffix) == 1]
    candidates = tuple(
        (piece, len(piece), scores.get(piece, unknown_score)) for piece in pieces
    )
    return next(suffix for suffix in suffixes if suffix in prefixes), candidates


def _may_follow(ranks: Mapping[str, float], left: str, right: str) -> bool:
    """Return whether applying BPE merges to `left + right` produces exactly these two pieces."""
    if left and left + right in ranks:
        return False
    symbols = ["", *left, *right, ""]
    num_left_symbols = len(left)
    # Rank of merging each symbol with the next; the empty sentinels at both ends never merge.
    pair_ranks = [
        ranks.get(first + second, -math.inf) for first, second in pairwise(left + right)
    ]
    merge_ranks = [-math.inf, *pair_ranks, -math.inf]
    while (best_rank := max(merge_ranks)) > -math.inf:
        merge_index = merge_ranks.index(best_rank)
        if merge_index == num_left_symbols:
            return False
        num_left_symbols -= merge_index < num_left_symbols
        symbols[merge_index] += symbols.pop(merge_index + 1)
        del merge_ranks[merge_index]
        for i in (merge_index - 1, merge_index):
            if 0 < i < len(merge_ranks) - 1:
                merge_ranks[i] = ranks.get(symbols[i] + symbols[i + 1], -math.inf)
    return symbols[-3:] == [left, right, ""]


def _find_convergence_point(backpointers: list[str], lookback: int) -> int:
    """Return the latest boundary shared by the best paths to the last `lookback + 1` boundaries."""
    last_boundary = len(backpointers) - 1
    heads = set(range(last_boundary - lookback, last_boundary + 1))
    while len(heads) > 1:
        heads.remove(head := max(heads))
        heads.add(head - len(backpointers[head]))
    return heads.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(piece := backpointers[boundary])
        boundary -= len(piece)
    return path[::-1]

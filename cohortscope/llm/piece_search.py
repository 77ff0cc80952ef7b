"""Subword segmentation using Viterbi search over an Aho-Corasick automaton.

The automaton scans each word once. At each position, its output links list the pieces ending there,
and each piece is a candidate for improving that position's best score.

Unigram scores are log-probabilities, and any piece may follow any other. BPE scores are only merge
priorities, so maximizing their sum does not give the expected encoding. However, a sequence is the
BPE encoding if and only if every adjacent pair, encoded on its own, yields the same two pieces. For
BPE, the search therefore allows only those transitions and finds the single valid path.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, lru_cache, partial
from itertools import pairwise

from cohortscope.workspace import register_module_by_value

register_module_by_value(__name__)

_NEG_INF = -math.inf
_STEP_CACHE_SIZE = 1 << 16
_MAX_SHARED_PREFIX = 32


class PieceSegmenter:
    """Segments words using piece ``scores``: merge priorities if ``merges``, otherwise additive."""

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        weights = dict.fromkeys(scores, 0.0) if merges else scores
        self._moves, self._fallbacks, self._outputs = _build_automaton(weights)
        is_compatible = partial(
            _is_compatible_pair, scores, cache(partial(_trace_merges, scores))
        )
        self._may_follow = (
            lru_cache(_STEP_CACHE_SIZE)(is_compatible) if merges else None
        )

    def split(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. An out-of-vocabulary character becomes its own piece.

        Results for the prefix shared with the previous word are reused, so sorted input is
        fastest.
        """
        transitions = self._moves
        failure_links = self._fallbacks
        outputs = self._outputs
        may_follow, prefix = self._may_follow, ""
        # One entry per position: (best score, last piece on the best path, automaton state).
        dp = [(0.0, "", 0)]
        for word in words:
            prefix = prefix[:_MAX_SHARED_PREFIX]
            while not word.startswith(prefix):
                prefix = prefix[:-1]
            del dp[len(prefix) + 1 :]
            state = dp[-1][2]
            for char in word[len(prefix) :]:
                while state and char not in transitions[state]:
                    state = failure_links[state]
                state = transitions[state].get(char, 0)
                best, last_piece = _NEG_INF, char
                for piece, length, weight in outputs[state]:
                    score, prev_piece, _ = dp[-length]
                    if score + weight > best and (
                        not may_follow or may_follow(prev_piece, piece)
                    ):
                        best, last_piece = score + weight, piece
                dp.append((dp[-1][0] if best == _NEG_INF else best, last_piece, state))
            path, end, prefix = [], len(word), word
            while end:
                path.append(last_piece := dp[end][1])
                end -= len(last_piece)
            yield path[::-1]


def _trace_merges(
    scores: Mapping[str, float], piece: str
) -> list[tuple[str, str, float]]:
    """Run BPE on a piece and return (first symbol, last symbol, next merge score) for each step."""
    symbols, steps = list(piece) or [""], []
    while True:
        pair_scores = [scores.get(a + b, _NEG_INF) for a, b in pairwise(symbols)]
        steps.append(
            (symbols[0], symbols[-1], best_score := max(pair_scores, default=_NEG_INF))
        )
        if best_score == _NEG_INF:
            return steps
        merge_index = pair_scores.index(best_score)
        symbols[merge_index] += symbols.pop(merge_index + 1)


def _is_compatible_pair(
    scores: Mapping[str, float], get_trace: Callable, left: str, right: str
) -> bool:
    """Check that both pieces form before any merge across their boundary (leftmost wins ties)."""
    left_trace = get_trace(left)
    right_trace = get_trace(right)
    i = j = 0
    while left:
        (_, left_symbol, left_score), (right_symbol, _, right_score) = (
            left_trace[i],
            right_trace[j],
        )
        if left_score < scores.get(left_symbol + right_symbol, _NEG_INF) >= right_score:
            return False
        if left_score < right_score:
            j += 1
        elif left_score > _NEG_INF:
            i += 1
        else:
            break
    return right_trace[-1][0] == right


def _build_automaton(
    weights: Mapping[str, float],
) -> tuple[list[dict], list[int], list[tuple]]:
    """Build the Aho-Corasick transitions, failure link and output pieces for each state."""
    transitions, outputs = [{}], [()]
    for piece, weight in weights.items():
        state = 0
        for char in piece:
            state = transitions[state].setdefault(char, len(transitions))
            if state == len(transitions):
                transitions.append({})
                outputs.append(())
        outputs[state] = ((piece, len(piece), weight),)
    failure_links = [0] * len(transitions)
    queue = list(transitions[0].values())
    for state in queue:
        for char, child in transitions[state].items():
            suffix_state = failure_links[state]
            while suffix_state and char not in transitions[suffix_state]:
                suffix_state = failure_links[suffix_state]
            failure_links[child] = transitions[suffix_state].get(char, 0)
            outputs[child] += outputs[failure_links[child]]
            queue.append(child)
    return transitions, failure_links, outputs

"""Infer a probabilistic automaton from example strings by merging compatible states.

Implements ALERGIA (Carrasco and Oncina, ICGI 1994), starting from a prefix tree with counts.
Candidate (blue) states are visited most frequent first. Each is merged into a confirmed (red) state
with a statistically indistinguishable suffix distribution, or promoted to red if there is none.
"""

import math
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

_END_SYMBOL = ""
_UNSEEN_PENALTY_BITS = 20.0


class Automaton(NamedTuple):
    """Per-state transition tables of symbol to (next state, log2 probability). Starts in state 0."""

    moves: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, string: str) -> float:
        """Return the log2 probability of the entire string, or ``-inf`` if it is not accepted."""
        state, total = 0, 0.0
        for symbol in (*string, _END_SYMBOL):
            if symbol not in self.moves[state]:
                return -math.inf
            state, log_prob = self.moves[state][symbol]
            total += log_prob
        return total


class _State:
    def __init__(self):
        self.counts: Counter[str] = Counter()
        self.next: dict[str, _State] = {}


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Fit an automaton to the examples. Lower ``significance`` merges and generalises more."""
    root = _build_prefix_tree(examples)
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    red_states = {root: 0}
    while frontier := [
        (src, sym)
        for src in red_states
        for sym, dst in src.next.items()
        if dst not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        blue = parent.next[symbol]
        # A low-count state is compatible with almost any other, so pick the most likely match.
        if compatible := [
            red for red in red_states if _are_compatible(red, blue, hoeffding_factor)
        ]:
            parent.next[symbol] = max(
                compatible, key=lambda red: _log_likelihood(red, blue)
            )
            _merge_states(blue, parent.next[symbol])
        else:
            red_states[blue] = len(red_states)
    return Automaton([_build_transitions(state, red_states) for state in red_states])


def _build_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[int, float]]:
    total = state.counts.total()
    return {
        symbol: (state_ids.get(state.next.get(symbol), 0), math.log2(count / total))
        for symbol, count in state.counts.items()
    }


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.next.get(symbol) or state.next.setdefault(symbol, _State())
        state.counts[_END_SYMBOL] += 1
    return root


def _are_compatible(red: _State, blue: _State, hoeffding_factor: float) -> bool:
    """Check that frequencies agree within the Hoeffding bound, following shared transitions."""
    pairs = [(red, blue)]
    while pairs:
        left, right = pairs.pop()
        n, m = left.counts.total(), right.counts.total()
        if (bound := hoeffding_factor * (n**-0.5 + m**-0.5)) < 1:
            symbols = left.counts.keys() | right.counts.keys()
            if any(
                abs(left.counts[sym] / n - right.counts[sym] / m) > bound
                for sym in symbols
            ):
                return False
            pairs += (
                (left.next[sym], dst)
                for sym, dst in right.next.items()
                if sym in left.next
            )
    return True


def _log_likelihood(red: _State, blue: _State) -> float:
    total = red.counts.total()
    return sum(
        count
        * (
            math.log2(red.counts[symbol] / total)
            if red.counts[symbol]
            else -_UNSEEN_PENALTY_BITS
        )
        for symbol, count in blue.counts.items()
    )


def _merge_states(blue: _State, red: _State) -> None:
    pairs = [(blue, red)]
    while pairs:
        source, target = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.next.items():
            if target.next.setdefault(symbol, child) is not child:
                pairs.append((child, target.next[symbol]))

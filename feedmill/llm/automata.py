"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA).

Each byte class in a pattern becomes a position in a Glushkov NFA, which has no epsilon transitions.
The NFA is converted to a DFA by subset construction, then minimized by partition refinement. Sets
of positions are represented as integer bitmasks.

Supported syntax: literals, escapes, classes, `.`, groups, `(?i:...)` for ASCII case-insensitive
matching, `|`, and greedy `*`, `+`, `?` and `{n,m}`. Anchors, lookarounds and backreferences are
rejected.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

# Limit the size of the transition tables, which are sent to every task.
MAX_STATES = 1 << 16
MAX_PATTERNS = 64

_ESCAPE_PATTERN = r"\\x[0-9A-Fa-f]{2}|\\[dDsSwWfnrtv]|\\\W"
_ATOM_PATTERN = rf"\[\^?\]?(?:\\.|[^\]\\])*\]|{_ESCAPE_PATTERN}|[^\\()|*+?{{\[^$]"
_QUANTIFIER_PATTERN = r"[*+?]|\{\d+(?:,\d*)?\}"
_TOKEN_PATTERN = re.compile(
    rf"\(\?i?:|\((?!\?)|[)|]|(?:{_QUANTIFIER_PATTERN})(?![*+?{{])|{_ATOM_PATTERN}",
    re.DOTALL,
)
_QUANTIFIER_SHORTHANDS = {"*": "{0,}", "+": "{1,}", "?": "{0,1}"}


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, where `moves[state, classes[byte]]` is the next state.

    Bit i of `accepts[state]` is set if the state accepts pattern i. No byte maps to the last
    class: it marks the boundary between two texts, which a match cannot cross.
    """

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    @classmethod
    def of(cls, patterns: Sequence[str], search_backward: bool = False) -> "Automaton":
        """Compile a start-anchored DFA, or a reversed, unanchored one if `search_backward`."""
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"An automaton takes at most {MAX_PATTERNS} patterns.")
        nfa = _PositionAutomaton(search_backward)
        fragments = [nfa.add(_parse(pattern)) for pattern in patterns]
        return cls(*_minimize_dfa(*nfa.subsets(fragments)))


class _Fragment(NamedTuple):
    """An NFA fragment: whether it matches the empty string, and its first and last positions."""

    optional: bool
    first: int
    last: int


class _PositionAutomaton:
    """A Glushkov NFA with a byte set and a follow set per position. Position 0 is the start."""

    def __init__(self, search_backward: bool):
        self.search_backward = search_backward
        self.takes = [frozenset()]
        self.follows = [0]

    def add(self, node: tuple) -> _Fragment:
        """Allocate new positions for a syntax tree node and return its fragment."""
        match node:
            case "bytes", byte_set:
                self.takes.append(byte_set)
                self.follows.append(0)
                return _Fragment(False, mask := 1 << len(self.takes) - 1, mask)
            case "either", alternatives:
                nullable, firsts, lasts = zip(*map(self.add, alternatives))
                return _Fragment(any(nullable), sum(firsts), sum(lasts))
            case "sequence", children:
                return self._chained(
                    [*map(self.add, children)][:: -1 if self.search_backward else 1]
                )
            case "repeat", child, min_count, max_count:
                copies = [
                    self.add(child)
                    for _ in range(
                        max(min_count, 1) if max_count is None else max_count
                    )
                ]
                if max_count is None:
                    self._link(copies[-1].last, copies[-1].first)
                tail = self._chained([])
                for copy in reversed(copies[min_count:]):
                    tail = self._chained([copy, tail])._replace(optional=True)
                return self._chained([*copies[:min_count], tail])

    def subsets(
        self, fragments: Sequence[_Fragment]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the DFA's byte classes, transitions and accept masks by subset construction."""
        self._link(1, sum(fragment.first for fragment in fragments))
        byte_masks = [
            sum(1 << i for i, byte_set in enumerate(self.takes) if byte in byte_set)
            for byte in range(256)
        ]
        class_masks = [*dict.fromkeys(byte_masks), 0]
        restart_mask = int(self.search_backward)
        states, state_ids, transitions = [1], {1: 0}, []
        for state in states:
            reachable = 0
            for position in _iter_set_bits(state):
                reachable |= self.follows[position]
            for target in (reachable & mask | restart_mask for mask in class_masks):
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                transitions.append(state_ids[target])
            if len(states) > MAX_STATES:
                raise ValueError(
                    f"The patterns need over {MAX_STATES} states; count less in them."
                )
        final_masks = [fragment.last | fragment.optional for fragment in fragments]
        accepts = [
            sum(1 << i for i, mask in enumerate(final_masks) if state & mask)
            for state in states
        ]
        return (
            np.array([class_masks.index(mask) for mask in byte_masks], np.int32),
            np.array(transitions, np.int32).reshape(len(states), -1),
            np.array(accepts, np.uint64),
        )

    def _chained(self, fragments: Sequence[_Fragment]) -> _Fragment:
        combined = _Fragment(True, 0, 0)
        for fragment in fragments:
            self._link(combined.last, fragment.first)
            combined = _Fragment(
                combined.optional and fragment.optional,
                combined.first | fragment.first * combined.optional,
                fragment.last | combined.last * fragment.optional,
            )
        return combined

    def _link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follows[position] |= targets


def _minimize_dfa(
    classes: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge equivalent states using Moore's partition refinement algorithm."""

    def assign_group_ids(signatures: np.ndarray) -> np.ndarray:
        signature_ids = {}
        group_ids = [
            signature_ids.setdefault(row.tobytes(), len(signature_ids))
            for row in signatures
        ]
        return np.array(group_ids, np.int32)

    groups = assign_group_ids(accepts)
    while (
        refined := assign_group_ids(np.column_stack([groups, groups[transitions]]))
    ).max() > groups.max():
        groups = refined
    _, representatives = np.unique(groups, return_index=True)
    return classes, groups[transitions[representatives]], accepts[representatives]


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (highest_bit := mask.bit_length() - 1)
        mask ^= 1 << highest_bit


@cache
def _matching_bytes(atom: str, any_case: bool) -> frozenset[int]:
    matcher = re.compile(atom.encode(), re.IGNORECASE if any_case else 0)
    return frozenset(byte for byte in range(256) if matcher.fullmatch(bytes([byte])))


def _parse(pattern: str) -> tuple:
    """Parse a pattern into a syntax tree of `bytes`, `either`, `sequence` and `repeat` nodes."""
    parse_error = ValueError(f"No automaton can be made of {pattern!r}.")
    tokens = _TOKEN_PATTERN.findall(pattern)
    if "".join(tokens) != pattern or not pattern.isascii():
        raise parse_error
    token_iter = iter([*tokens, ")"])

    def parse_group(any_case: bool) -> tuple:
        alternatives = [nodes := []]
        for token in token_iter:
            if token == ")":
                return "either", [("sequence", branch) for branch in alternatives]
            if token == "|":
                alternatives.append(nodes := [])
            elif token.startswith("("):
                nodes.append(parse_group(any_case or token == "(?i:"))
            elif not re.fullmatch(_QUANTIFIER_PATTERN, token):
                nodes.append(("bytes", _matching_bytes(token, any_case)))
            elif nodes:
                counts = _QUANTIFIER_SHORTHANDS.get(token, token)[1:-1].split(",")
                max_count = int(counts[-1]) if counts[-1] else None
                nodes.append(("repeat", nodes.pop(), int(counts[0]), max_count))
            else:
                break
        raise parse_error

    tree = parse_group(False)
    if any(token_iter):
        raise parse_error
    return tree

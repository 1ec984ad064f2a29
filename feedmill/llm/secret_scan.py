"""Detect credentials in documents using one automaton for all rules.

A single backward pass over the bytes finds every offset at which a match of any rule starts, at a
cost independent of the number of rules. A second automaton scans forward from only those offsets
to find where each match ends. The scan needs no backtracking and no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm import corpus
from feedmill.llm.automata import Automaton
from feedmill.llm.spans import SPANS_SCHEMA, cut_documents
from feedmill.llm.texts import Block, lists, make_struct_array
from feedmill.llm.vectors import merge_spans

# Bytes scanned per chunk, and the length of the lanes a chunk is split into for vectorization.
_PASS_BYTES = 1 << 20
_LANE_BYTES = 500

_SCAN_RESULT_SCHEMA = f"""STRUCT<findings: ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT,
    secret_start: BIGINT>>, spans: {SPANS_SCHEMA}>"""


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: an optional `context` pattern followed by the `secret` pattern.

    A match is reported if at least `min_length` bytes follow its longest context. This is much
    cheaper than a counted repetition in the pattern, which multiplies the number of states. See
    `automata` for the supported pattern syntax.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1


# Values assigned to credential-like names, cloud access key IDs, and hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the documented formats of widely used tokens and keys.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"(gh[opsur]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    SecretRule("slack", r"xox[abeprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", min_length=24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40
    ),
    SecretRule(
        "authorization",
        r"[A-Za-z0-9+/_.=-]+",
        context=r"(?i:authorization:\x20*(basic|bearer))\x20+",
        min_length=12,
    ),
    SecretRule("url_password", r"[^\s/:@]+@", context=r"://[^\s/:@]+:", min_length=4),
    SecretRule(
        "private_key",
        r"([A-Za-z0-9+/=:,\\\s]-?)+-----END [A-Z ]*PRIVATE KEY-----",
        context=r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
        min_length=64,
    ),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each document's `doc_id`, its `findings`, and the merged byte `spans` of its secrets.

    A finding holds the rule's `kind` and the `start`, `end` and `secret_start` offsets in code
    points. Each rule yields its non-overlapping leftmost-longest matches. A match that is too short
    is discarded but still consumes its text. Findings from different rules may overlap. They are
    sorted by start offset, then by rule order.

    Null or empty text has no findings, and empty input returns no rows. Rows are scanned
    independently, regardless of ID, and other columns are ignored. Texts and secrets of any length
    are scanned in full, in 1 MiB chunks.
    """
    scan_result = _scan_text_column(docs, rules).alias("found")
    return (
        corpus.ensure_parallelism(docs)
        .select("doc_id", scan_result)
        .select("doc_id", "found.*")
    )


def remove_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Remove the `spans` reported by `find_secrets`, dropping documents that become blank."""
    spans = _scan_text_column(docs, rules)["spans"].alias("spans")
    return cut_documents(
        corpus.ensure_parallelism(docs).select(F.struct("*").alias("doc"), spans)
    )


@lru_cache(maxsize=4)
def compiled(rules: tuple[SecretRule, ...]) -> tuple[Automaton, Automaton]:
    """Compile a backward automaton for match starts and a forward one for matches and contexts."""
    patterns = [f"({rule.context})({rule.secret})" for rule in rules]
    search = Automaton.of(patterns, search_backward=True)
    if search.accepts[0]:
        raise ValueError("A rule must not match the empty text.")
    return search, Automaton.of([*patterns, *(rule.context for rule in rules)])


class SecretScanner:
    """Scans blocks of text using the automata returned by `compiled`."""

    def __init__(
        self, rules: Sequence[SecretRule], search: Automaton, forward: Automaton
    ):
        self.rules, self.search = rules, search
        self.steps = forward.moves[:, forward.classes].tolist()
        self.accepts = forward.accepts.tolist()
        reachable = forward.accepts
        while (
            (
                expanded := reachable
                | np.bitwise_or.reduce(reachable[forward.moves], axis=1)
            )
            != reachable
        ).any():
            reachable = expanded
        self.may_accept = reachable.tolist()
        # The backward pass represents each state as its row offset in this flat transition table.
        self.table = (search.moves * search.moves.shape[1]).ravel()
        self.is_match = np.repeat(search.accepts != 0, search.moves.shape[1])

    def matches(self, block: Block) -> np.ndarray:
        """Return the sorted matches as four rows: start, rule index, end and secret start."""
        data = block.data.data
        matches = []
        last_ends = [0] * len(self.rules)
        for offsets, rule_masks in self._beginnings(block):
            for rule_idx, rule in enumerate(self.rules):
                starts = offsets[rule_masks >> np.uint64(rule_idx) & np.uint64(1) == 1]
                while (idx := starts.searchsorted(last_ends[rule_idx])) < len(starts):
                    start = int(starts[idx])
                    text_end = block.bounds[block.bounds.searchsorted(start, "right")]
                    secret_start, last_ends[rule_idx] = self._longest(
                        data[:text_end], start, rule_idx
                    )
                    if last_ends[rule_idx] - secret_start >= rule.min_length:
                        matches.append(
                            (start, rule_idx, last_ends[rule_idx], secret_start)
                        )
        return np.array(sorted(matches), np.int64).reshape(-1, 4).T

    def _beginnings(self, block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each chunk's match start offsets in ascending order, with their rule bitmasks."""
        num_symbols = self.search.moves.shape[1]
        state = 0
        results = []
        for offset in reversed(range(0, len(block.data), _PASS_BYTES)):
            chunk = block.data[offset : offset + _PASS_BYTES]
            bounds = (
                block.bounds[
                    (block.bounds >= offset) & (block.bounds < offset + len(chunk))
                ]
                - offset
            )
            symbols = np.insert(
                self.search.classes.take(chunk), bounds, num_symbols - 1
            )
            states = self._run(symbols[::-1], state)[::-1]
            state = int(states[0])
            hits = np.flatnonzero(self.is_match.take(states))
            num_inserted = np.searchsorted(bounds + np.arange(len(bounds)), hits)
            results.append(
                (
                    offset + hits - num_inserted,
                    self.search.accepts[states[hits] // num_symbols],
                )
            )
        return results[::-1]

    def _run(self, symbols: np.ndarray, state: int) -> np.ndarray:
        """Return the automaton state after each symbol.

        All lanes advance in lockstep from the initial state. The correct state is then propagated
        across each lane boundary until it converges with the lane's speculative state, which
        happens quickly outside a match.
        """
        padded = np.pad(symbols, (0, -len(symbols) % _LANE_BYTES))
        lanes = padded.reshape(-1, _LANE_BYTES).T.copy()
        prev_states = 0
        for step in lanes:
            prev_states = self.table.take(step + prev_states, out=step, mode="clip")
        states = lanes.T.ravel()
        table = self.table.data
        symbol_view = padded.data
        state_view = states.data
        for lane_start in range(0, len(padded), _LANE_BYTES):
            for pos in range(lane_start, lane_start + _LANE_BYTES):
                if state_view[pos] == (state := table[state + symbol_view[pos]]):
                    break
                state_view[pos] = state
            state = state_view[lane_start + _LANE_BYTES - 1]
        return states[: len(symbols)]

    def _longest(self, text: memoryview, start: int, number: int) -> tuple[int, int]:
        """Return the secret's byte span in the longest match of rule `number` at `start`."""
        match_bit = 1 << number
        context_bit = 1 << len(self.rules) + number
        state, context_end, secret_span = 0, start, None
        for end, byte in enumerate(text[start:], start + 1):
            state = self.steps[state][byte]
            if not self.may_accept[state] & match_bit:
                break
            if self.accepts[state] & match_bit:
                secret_span = context_end, end
            if self.accepts[state] & context_bit:
                context_end = end
        return secret_span


def _scan_text_column(docs: DataFrame, rules: Sequence[SecretRule]) -> Column:
    automata = docs.sparkSession.sparkContext.broadcast(
        [*map(vars, compiled(tuple(rules)))]
    )

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(
            rules, *(Automaton(**arrays) for arrays in automata.value)
        )
        for texts in batches:
            blocks = Block.of(texts).split(_PASS_BYTES)
            yield pa.concat_arrays([_scan_block(scanner, block) for _, block in blocks])

    return F.arrow_udf(scan, _SCAN_RESULT_SCHEMA)("text")


def _scan_block(scanner: SecretScanner, block: Block) -> pa.Array:
    starts, rule_indices, ends, secret_starts = scanner.matches(block)
    text_indices = np.searchsorted(block.bounds, starts, "right") - 1
    text_starts = block.bounds[text_indices]
    continuations = np.flatnonzero(block.data & 0xC0 == 0x80)

    def to_code_point_offsets(offsets: np.ndarray) -> np.ndarray:
        return (
            offsets
            - text_starts
            - continuations.searchsorted(offsets)
            + continuations.searchsorted(text_starts)
        )

    findings = make_struct_array(
        kind=pa.array([rule.kind for rule in scanner.rules], pa.string()).take(
            rule_indices
        ),
        start=to_code_point_offsets(starts),
        end=to_code_point_offsets(ends),
        secret_start=to_code_point_offsets(secret_starts),
    )
    span_rows, span_starts, span_ends = merge_spans(
        text_indices, secret_starts - text_starts, ends - text_starts
    )
    return make_struct_array(
        findings=lists(text_indices, len(block), findings),
        spans=lists(
            span_rows, len(block), make_struct_array(start=span_starts, end=span_ends)
        ),
    )

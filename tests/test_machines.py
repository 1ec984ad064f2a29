"""Tests for state machine transitions.

Also checks that advancing over slices using their digests matches row-by-row execution.
"""

from itertools import accumulate, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.operators import machines as m

thorough_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
borders = st.sets(st.integers(1, 59), max_size=12)


def row_sequences(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=1, max_size=60)


def run_sequentially(machine, rows, state=None):
    return [state := machine.step(state, *row) for row in rows]


def assert_skipping_is_exact(machine, rows, boundaries):
    expected = run_sequentially(machine, rows)
    start_state = None
    for start, end in pairwise(
        [0, *sorted(index for index in boundaries if index < len(rows)), len(rows)]
    ):
        assert run_sequentially(machine, rows[start:], start_state) == expected[start:]
        start_state = machine.skip(
            start_state, machine.digest(*map(list, zip(*rows[start:end])))
        )


@thorough_settings
@given(
    row_sequences(
        st.sampled_from([0, 1, 100_000, 333_333, 333_334, 500_000, 10**6, 10**7]),
        st.sampled_from([1, 1, 6]),
    ),
    st.integers(1, 5),
    st.integers(1, 9),
    borders,
)
def test_sliced_token_bucket_matches_sequential(events, rate, capacity, boundaries):
    gaps, costs = zip(*events)
    rows = [(now, rate, capacity, cost) for now, cost in zip(accumulate(gaps), costs)]
    assert_skipping_is_exact(m.TokenBucket(()), rows, boundaries)


@thorough_settings
@given(
    row_sequences(
        st.sampled_from([0, 1, 5, 10, 30, 31]), st.sampled_from([0, 1, 1, 2])
    ),
    st.integers(1, 5),
    borders,
)
def test_sliced_circuit_breaker_matches_sequential(events, threshold, boundaries):
    gaps, outcomes = zip(*events)
    assert_skipping_is_exact(
        m.CircuitBreaker((), threshold, 30),
        list(zip(accumulate(gaps), outcomes)),
        boundaries,
    )


@thorough_settings
@given(
    row_sequences(st.sampled_from([0, 0, 0, 1, 2])),
    st.integers(0, 4),
    st.booleans(),
    borders,
)
def test_sliced_window_quota_matches_sequential_and_enforces_limit(
    events, quota, sliding, boundaries
):
    rows = [(window, quota) for window in accumulate(gap for (gap,) in events)]
    machine = m.WindowQuota((), sliding)
    assert_skipping_is_exact(machine, rows, boundaries)
    admitted_windows = [
        state[0] for state in run_sequentially(machine, rows) if state[-1]
    ]
    assert all(
        admitted_windows.count(w) + sliding * admitted_windows.count(w - 1) <= quota
        for w in admitted_windows
    )


@thorough_settings
@given(row_sequences(st.integers(-6, 6)), borders)
def test_sliced_bounded_sum_matches_sequential(rows, boundaries):
    assert_skipping_is_exact(m.BoundedSum((), -7, 9), rows, boundaries)


def test_circuit_breaker_opens_blocks_probes_and_closes():
    failure = m.COUNTED_FAILURE
    success = m.SUCCESS
    other_failure = m.OTHER_FAILURE
    transitions = [
        ((0, failure), "CLOSED", False),
        ((1, success), "CLOSED", False),
        ((2, other_failure), "CLOSED", False),
        ((3, failure), "OPEN", False),
        ((33, success), "OPEN", True),
        ((34, other_failure), "HALF_OPEN", False),
        ((35, failure), "OPEN", False),
        ((66, success), "CLOSED", False),
    ]
    states = run_sequentially(
        m.CircuitBreaker((), 2, 30), [row for row, _, _ in transitions]
    )
    assert [(m.BREAKER_STATES[s[0]], bool(s[3])) for s in states] == [
        step[1:] for step in transitions
    ]


def test_token_bucket_refill_discards_fractional_tokens():
    rows = [(now, 1, 1, 1) for now in (0, 1_900_000, 2_100_000, 2_900_000)]
    assert [allowed for _, _, allowed in run_sequentially(m.TokenBucket(()), rows)] == [
        1,
        1,
        0,
        1,
    ]

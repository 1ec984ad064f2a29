"""State machines for `folds.fold`: rate limiters, a circuit breaker, a bounded sum and a cooldown.

Times are in microseconds. `step` defines the state transition; `digest` and `skip` let a fold
fast-forward over a slice of a hot key. The token bucket and circuit breaker digests rely on the
entry state's timestamp mattering only until the first refill or the end of the first cooldown, so
per-row results are only stored up to that point.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

MICROS_PER_SECOND = 1_000_000

BREAKER_STATES = ("CLOSED", "OPEN", "HALF_OPEN")
CLOSED, OPEN, HALF_OPEN = range(3)
SUCCESS, COUNTED_FAILURE, OTHER_FAILURE = range(3)


@dataclass(frozen=True)
class TokenBucket:
    """Token bucket rate limiter. Inputs: time, tokens per second, capacity and request cost.

    Only whole tokens are added, and the refill time advances only when at least one has accrued.
    A request is allowed while any token remains, even if it costs more than is available.
    """

    inputs: tuple[str, str, str, str]
    fields = ("tokens", "clock", "allowed")

    def step(self, state, now, rate, capacity, cost):
        tokens, refilled_at, _ = state or (capacity, now, 0)
        accrued = (now - refilled_at) * rate // MICROS_PER_SECOND
        if accrued > 0:
            tokens = min(capacity, tokens + accrued)
            refilled_at = now
        return max(0, tokens - cost), refilled_at, int(tokens > 0)

    def digest(self, times, rates, capacities, costs):
        # After a refill at row i to x tokens, the slice ends with clamp(x + shift, low, high).
        rate = rates[0]
        capacity = capacities[0]
        refill_interval = -(-MICROS_PER_SECOND // rates[0])
        cumulative_costs = [0, *accumulate(costs)]
        exit_params = [None] * len(times)
        for i in reversed(range(len(times))):
            refill_idx = bisect_left(times, times[i] + refill_interval, i)
            consumed = cumulative_costs[refill_idx] - cumulative_costs[i]
            if refill_idx == len(times):
                exit_params[i] = (-consumed, 0, capacity, times[i])
                continue
            accrued = min(
                capacity, (times[refill_idx] - times[i]) * rate // MICROS_PER_SECOND
            )
            shift, low, high, refilled_at = exit_params[refill_idx]
            low, high = _clamp(accrued + shift, low, high), _clamp(
                capacity + shift, low, high
            )
            exit_params[i] = (shift + accrued - consumed, low, high, refilled_at)
        prefix_len = bisect_left(times, times[0] + refill_interval) + 1
        return (
            rate,
            capacity,
            refill_interval,
            times[:prefix_len],
            cumulative_costs[: prefix_len + 1],
            exit_params[:prefix_len],
        )

    def skip(self, state, digest):
        rate, capacity, refill_interval, times, cumulative_costs, exit_params = digest
        tokens, refilled_at, _ = state or (capacity, times[0], 0)
        refill_idx = bisect_left(times, refilled_at + refill_interval)
        state = (max(0, tokens - cumulative_costs[refill_idx]), refilled_at, 0)
        if refill_idx == len(times):
            return state
        tokens = self.step(state, times[refill_idx], rate, capacity, 0)[0]
        shift, low, high, refilled_at = exit_params[refill_idx]
        return _clamp(tokens + shift, low, high), refilled_at, 0


@dataclass(frozen=True)
class WindowQuota:
    """Fixed or sliding window rate limiter.

    Inputs: window number, quota and, if a row represents a whole window, its request count.
    A sliding quota also counts requests admitted in the immediately preceding window.
    """

    inputs: tuple[str, str]
    sliding: bool
    fields = ("window", "admitted", "admitted_before", "allowed")

    def step(self, state, window, quota, request_count=1):
        last_window, admitted, prev_admitted, _ = state or (window, 0, 0, 0)
        if window != last_window:
            admitted, prev_admitted = 0, (
                admitted if self.sliding and window == last_window + 1 else 0
            )
        allowed = _clamp(quota - admitted - prev_admitted, 0, request_count)
        return window, admitted + allowed, prev_admitted, allowed

    def digest(self, windows, quotas, request_counts=None):
        return (
            dict(zip(zip(windows, quotas), request_counts))
            if request_counts
            else Counter(zip(windows, quotas))
        )

    def skip(self, state, digest):
        for (window, quota), request_count in digest.items():
            state = self.step(state, window, quota, request_count)
        return state


@dataclass(frozen=True)
class CircuitBreaker:
    """Circuit breaker. Inputs: time, outcome and optional per-key `threshold` and `pause`.

    The failure count resets only after the breaker has opened and closed again.
    """

    inputs: tuple[str, str]
    threshold: int
    pause: int
    fields = ("phase", "failures", "opened_at", "blocked")

    def step(self, state, now, outcome, *overrides):
        threshold, cooldown = overrides or (self.threshold, self.pause)
        phase, failures, opened_at, _ = state or (CLOSED, 0, 0, 0)
        if phase == OPEN and now - opened_at <= cooldown:
            return OPEN, failures, opened_at, 1
        if outcome == COUNTED_FAILURE:
            if failures + 1 >= threshold:
                return OPEN, threshold, now, 0
            return CLOSED, failures + 1, 0, 0
        if phase == CLOSED:
            return CLOSED, failures, 0, 0
        return (CLOSED, 0, 0, 0) if outcome == SUCCESS else (HALF_OPEN, failures, 0, 0)

    def digest(self, times, outcomes, *overrides):
        threshold, cooldown = [column[0] for column in overrides] or (
            self.threshold,
            self.pause,
        )
        # The slice's final state if entered CLOSED (by failure count) or first probed at row i.
        from_closed = [(CLOSED, count, 0, 0) for count in range(threshold)]
        from_probe = [(HALF_OPEN, threshold, 0, 0)] * (len(times) + 1)
        for i in reversed(range(len(times))):
            if outcomes[i] == COUNTED_FAILURE:
                probe_idx = bisect_right(times, times[i] + cooldown, i)
                open_state = (OPEN, threshold, times[i], 0)
                from_probe[i] = (
                    from_probe[probe_idx] if probe_idx < len(times) else open_state
                )
                from_closed = [*from_closed[1:], from_probe[i]]
            else:
                from_probe[i] = (
                    from_closed[0] if outcomes[i] == SUCCESS else from_probe[i + 1]
                )
        last_idx = min(bisect_right(times, times[0] + cooldown), len(times) - 1)
        boundaries = [
            i for i in range(last_idx) if from_probe[i] != from_probe[i + 1]
        ] + [last_idx]
        return (
            cooldown,
            from_closed,
            [times[i] for i in boundaries],
            [from_probe[i] for i in boundaries],
        )

    def skip(self, state, digest):
        cooldown, from_closed, times, from_probe = digest
        phase, failures, opened_at, _ = state or (CLOSED, 0, 0, 0)
        if phase == CLOSED:
            return from_closed[failures]
        probe_idx = bisect_right(times, opened_at + cooldown) if phase == OPEN else 0
        return from_probe[probe_idx] if probe_idx < len(times) else state


@dataclass(frozen=True)
class BoundedSum:
    """Running sum that starts at 0 and is clamped to its bounds after every row. Input: a delta."""

    inputs: tuple[str]
    low: int
    high: int
    fields = ("level",)

    def step(self, state, delta):
        return (_clamp((state or (0,))[0] + delta, self.low, self.high),)

    def digest(self, deltas):
        (low,), (high,) = (
            reduce(self.step, deltas, (bound,)) for bound in (self.low, self.high)
        )
        return sum(deltas), low, high

    def skip(self, state, digest):
        shift, low, high = digest
        return (_clamp((state or (0,))[0] + shift, low, high),)


@dataclass(frozen=True)
class Cooldown:
    """Throttle that keeps a row at least `pause` after the last kept row. Inputs: time, row id."""

    inputs: tuple[str, str]
    pause: int
    fields = ("kept_at", "kept_id")

    def step(self, state, now, row_id):
        return state if state and now - state[0] < self.pause else (now, row_id)


def _clamp(value: int, low: int, high: int) -> int:
    return max(low, min(high, value))

"""Reference models for the jobs that process the request log sequentially."""

import re
from collections import Counter
from datetime import timedelta
from math import ceil, floor
from urllib.parse import urlsplit

from tests.models import common as c
from tests.models.common import model, ok


class RangeMatcher:
    """Matches any number between `low` and `high`, inclusive."""

    def __init__(self, low, high):
        self.low, self.high = low, high

    def __eq__(self, value):
        return value is not None and self.low <= value <= self.high


def limits(api):
    settings = (
        (api.rate_per_second, api.burst_size, api.rate_window_ms)
        if api
        else (None,) * 3
    )
    return [
        value if (value or 0) > 0 else default
        for value, default in zip(settings, (100, 200, 60_000))
    ]


def window_decisions(t, sliding):
    allowed_counts = Counter()
    for row in t.requests:
        rate, _, window_ms = limits(row.api)
        window, elapsed_ms = divmod(c.to_epoch_micros(row.ts) // 1000, window_ms)
        used = allowed_counts[row.api_id, window] + (
            allowed_counts[row.api_id, window - 1] if sliding else 0
        )
        allowed = used < rate * (window_ms // 1000)
        allowed_counts[row.api_id, window] += allowed
        yield (
            row,
            allowed,
            c.EPOCH + timedelta(milliseconds=window * window_ms),
            0 if allowed else window_ms - elapsed_ms,
        )


def token_bucket_decisions(t):
    buckets = {}
    for row in t.requests:
        (rate, burst, _), now = limits(row.api), c.to_epoch_micros(row.ts)
        tokens, last_refill = buckets.get(row.api_id, (burst, now))
        if new_tokens := (now - last_refill) * rate // 10**6:
            tokens = min(burst, tokens + new_tokens)
            last_refill = now
        if allowed := tokens > 0:
            tokens -= 1
            tokens -= min(tokens, 5) if row.status_code == 429 else 0
        buckets[row.api_id] = tokens, last_refill
        yield row, allowed, tokens, 0 if allowed else 1000 // rate


def leaky_bucket_decisions(t):
    buckets = {}
    for row in t.requests:
        (rate, burst, _), now = limits(row.api), c.to_epoch_micros(row.ts)
        level, last_leak = buckets.get(row.api_id, (0, now))
        if leaked := (now - last_leak) * rate // 10**6:
            level, last_leak = max(0, level - leaked), now
        allowed = level < burst
        buckets[row.api_id] = level + allowed, last_leak
        yield row, allowed, level + allowed, 0 if allowed else 1000 // rate


@model
def throttle_fixed_window(t):
    return [
        (r.request_id, r.api_id, window_start, allowed, wait_ms)
        for r, allowed, window_start, wait_ms in window_decisions(t, False)
    ]


@model
def throttle_sliding_window(t):
    return [
        (r.request_id, r.api_id, allowed, wait_ms)
        for r, allowed, _, wait_ms in window_decisions(t, True)
    ]


@model
def throttle_token_bucket(t):
    return [
        (row.request_id, row.api_id, *decision)
        for row, *decision in token_bucket_decisions(t)
    ]


@model
def throttle_leaky_bucket(t):
    return [
        (row.request_id, row.api_id, *decision)
        for row, *decision in leaky_bucket_decisions(t)
    ]


@model
def stream_throttle(t):
    limiters = (
        window_decisions(t, False),
        window_decisions(t, True),
        token_bucket_decisions(t),
        leaky_bucket_decisions(t),
    )
    for row, *decisions in zip(t.requests, *limiters):
        yield row.request_id, row.api_id, *(decision[1] for decision in decisions)


@model
def throttle_stats(t):
    for api_id, decisions in c.group_by(
        token_bucket_decisions(t), lambda decision: decision[0].api_id
    ).items():
        denied = sum(not decision[1] for decision in decisions)
        burst = limits(t.apis.get(api_id))[1]
        utilization_pct = 100 * (burst - decisions[-1][2]) / burst
        yield api_id, len(decisions) - denied, denied, 100 * denied / len(
            decisions
        ), utilization_pct


@model
def throttle_scopes(t):
    apis_by_scope = c.group_by(
        t.apis.values(), lambda api: (api.connector_id, api.task_no)
    )
    apis_by_scope |= c.group_by(t.apis.values(), lambda api: api.connector_id)
    request_counts = Counter()

    def try_acquire(scope, row):
        rate, _, window_ms = map(min, zip(*map(limits, apis_by_scope[scope])))
        window_key = scope, c.to_epoch_micros(row.ts) // 1000 // window_ms
        request_counts[window_key] += 1
        return request_counts[window_key] <= rate * (window_ms // 1000)

    for row in (row for row in t.requests if row.api):
        task_key = row.api.connector_id, row.api.task_no
        yield row.request_id, *task_key, try_acquire(task_key, row), try_acquire(
            task_key[0], row
        )


def is_breaker_failure(row):
    if row.status_code is not None:
        return row.status_code == 429 or row.status_code >= 500
    is_network_error = row.error_class in (
        "ConnectException",
        "SocketTimeoutException",
        "UnknownHostException",
    )
    return is_network_error or re.search(
        "connection|timeout", (row.error_message or "").lower()
    )


def simulate_circuit_breaker(rows):
    """Yield (blocked, state, failure count, trip timestamps) for each request of one API."""
    state, failures, trip_times = "CLOSED", 0, []
    for row in rows:
        blocked = state == "OPEN" and row.ts - trip_times[-1] <= timedelta(seconds=30)
        if not blocked:
            state = "HALF_OPEN" if state == "OPEN" else state
            if state == "HALF_OPEN" and ok(row):
                state, failures = "CLOSED", 0
            elif is_breaker_failure(row) and (failures := min(failures + 1, 5)) == 5:
                state = "OPEN"
                trip_times.append(row.ts)
        yield blocked, state, failures, trip_times


@model
def circuit_breaker_states(t):
    for api_id, rows in c.group_by_api(t.requests).items():
        yield from (
            (row.request_id, api_id, *step[:3])
            for row, step in zip(rows, simulate_circuit_breaker(rows))
        )


@model
def breaker_outages(t):
    outages = []
    for api_id, rows in c.group_by_api(t.requests).items():
        threshold = t.option(api_id, "breaker_threshold", 5, 1, 100)
        recovery_timeout = timedelta(
            milliseconds=t.option(api_id, "breaker_recovery_ms", 30_000, 5000, 300_000)
        )
        failures, outage, opened_at = 0, None, None
        for row in rows:
            if outage is None:
                if (failures := failures + bool(is_breaker_failure(row))) == threshold:
                    outages.append(
                        outage := [
                            api_id,
                            row.request_id,
                            opened_at := row.ts,
                            None,
                            0,
                            0,
                            0,
                        ]
                    )
            elif row.ts - opened_at <= recovery_timeout:
                outage[5:] = outage[5] + 1, outage[6] + (row.record_count or 0)
            elif ok(row):
                outage[3], outage, failures = row.ts, None, 0
            elif is_breaker_failure(row):
                outage[4], opened_at = outage[4] + 1, row.ts
    return list(map(tuple, outages))


@model
def stream_breaker(t):
    for api_id, rows in c.group_by_api(t.requests).items():
        steps = list(simulate_circuit_breaker(rows))
        _, state, _, trip_times = steps[-1]
        yield (
            api_id,
            state,
            len(trip_times),
            sum(step[0] for step in steps),
            max(trip_times, default=None),
        )


@model
def api_health(t):
    requests_by_api = c.group_by_api(t.requests)
    for api_id in t.apis:
        if rows := requests_by_api[api_id]:
            state = list(simulate_circuit_breaker(rows))[-1][1]
            success_pct = 100 * sum(map(ok, rows)) / len(rows)
            health = (
                "DOWN"
                if state == "OPEN" or success_pct < 85
                else "DEGRADED" if success_pct < 95 else "UP"
            )
            yield api_id, len(rows), success_pct, state, health
        else:
            yield api_id, 0, 0.0, "CLOSED", "UNKNOWN"


@model
def alert_conditions(t):
    stats_by_api = {}
    for row in t.requests:
        stats = stats_by_api.setdefault(row.api_id, Counter())
        stats.update(
            requests=1,
            failures=not ok(row),
            timed=row.duration_ms is not None,
            ms=row.duration_ms or 0,
        )
        stats["streak"] = 0 if ok(row) else stats["streak"] + 1
        mean_latency_ms = stats["ms"] // max(stats["timed"], 1)
        for triggered, alert_type, severity, observed in (
            (stats["streak"] > 5, "CONSECUTIVE_FAILURES", "CRITICAL", stats["streak"]),
            (
                stats["failures"] * 10 > stats["requests"],
                "HIGH_ERROR_RATE",
                "WARNING",
                stats["failures"] / stats["requests"],
            ),
            (mean_latency_ms > 5000, "HIGH_RESPONSE_TIME", "WARNING", mean_latency_ms),
        ):
            if triggered:
                yield row.request_id, alert_type, row.api_id, row.ts, severity, float(
                    observed
                )


@model
def stream_alert_dedup(t):
    last_raised_at = {}
    for request_id, alert_type, api_id, ts, severity, _ in alert_conditions(t):
        if (api_id, alert_type) not in last_raised_at or ts - last_raised_at[
            api_id, alert_type
        ] >= timedelta(minutes=15):
            last_raised_at[api_id, alert_type] = ts
            yield request_id, alert_type, api_id, ts, severity


@model
def alert_dedup(t):
    alert_counts = Counter()
    for request_id, alert_type, api_id, ts, severity in stream_alert_dedup(t):
        if api := t.apis.get(api_id):
            yield (
                request_id,
                alert_type,
                api_id,
                api.connector_id,
                ts,
                severity,
                alert_counts[api.connector_id] // 10 + 1,
            )
            alert_counts[api.connector_id] += 1


def is_retryable(row):
    if row.status_code is None:
        return row.error_class not in (
            "RuntimeException",
            "IllegalArgumentException",
            "IllegalStateException",
            "CertificateException",
        )
    retryable_codes = {401, 408, 429, 502, 503, 504}
    for entry in (c.trim(row.api.retry_on_status) or "400-").split(","):
        if match := re.fullmatch(r"([0-9]+)(-([0-9]*))?", c.trim(entry)):
            retryable_codes.update(
                range(
                    int(match[1]), int((match[3] or 9999) if match[2] else match[1]) + 1
                )
            )
    return row.status_code in retryable_codes


@model
def dead_letter_redrive(t):
    def get_request_key(row):
        return row.api_id, row.http_method, row.request_url, row.parent_value

    responses = (
        row for row in t.responses if row.api and (not ok(row) or c.trim(row.body))
    )
    for rows in c.group_by(responses, get_request_key).values():
        failures = 0
        for i, row in enumerate(rows):
            failures = failures + 1 if row.json is c.MISSING else 0
            recovered_by = next(
                (r.response_id for r in rows[i:] if r.json is not c.MISSING), None
            )
            action = "RETRY" if ok(row) or is_retryable(row) else "PARKED"
            outcome = (
                "RECOVERED"
                if recovered_by is not None
                else action if row is rows[-1] else "SUPERSEDED"
            )
            if failures:
                yield row.response_id, row.api_id, outcome, recovered_by, failures


@model
def retry_decisions(t):
    for row in (row for row in t.requests if row.api and not ok(row)):
        api, retryable = row.api, is_retryable(row)
        will_retry = retryable and row.attempt < api.max_retries
        delays = (None, None)
        if will_retry and api.retry_policy == "CONSTANT_VALUE":
            delays = api.retry_backoff_ms, api.retry_backoff_ms
        elif will_retry:
            backoff_ms = min(60_000, api.retry_backoff_ms * 2 ** max(row.attempt, 0))
            delays = backoff_ms, RangeMatcher(backoff_ms // 2, backoff_ms * 1.5)
        yield row.request_id, row.api_id, retryable, will_retry, *delays


@model
def adaptive_poll_intervals(t):
    for api_id, polls in c.group_by_api(
        r for r in t.requests if ok(r) and r.record_count is not None
    ).items():
        empty_polls, interval = 0, (
            base_interval := t.option(api_id, "request_interval_ms", 60_000, low=1)
        )
        max_factor = 4 if t.option(api_id, "adaptive_polling", True) else 1
        for poll in polls:
            empty_polls = 0 if poll.record_count > 0 else empty_polls + 1
            interval *= 0.8 if empty_polls == 0 else 1 if empty_polls < 3 else 1.5
            interval = min(
                base_interval * max_factor, max(base_interval / max_factor, interval)
            )
            yield (
                poll.request_id,
                api_id,
                empty_polls == 0,
                empty_polls,
                RangeMatcher(interval - 0.501, interval + 0.501),
            )


@model
def dedup_requests(t):
    def get_dedup_key(row):
        query = "".join(
            f"{name}={value}&"
            for name, value in sorted(c.parse_url_params(row.request_url).items())
        )
        endpoint = re.split("[?#]", row.request_url)[0]
        return (
            row.api_id,
            f"{c.first(row.http_method, 'GET').upper()}:{endpoint}{query and '?'}{query}",
        )

    return [
        (*key, len(rows), rows[0].request_id, rows[-1].ts)
        for key, rows in c.group_by(t.requests, get_dedup_key).items()
    ]


@model
def hot_request_keys(t):
    for url, request_count in Counter(row.request_url for row in t.requests).items():
        if request_count * 1000 >= len(t.requests):
            parts = urlsplit(url)
            host = re.sub(r":[0-9]*\Z", "", parts.netloc.rpartition("@")[2])
            yield (
                url,
                *(
                    (host, parts.path)
                    if parts.scheme in ("http", "https")
                    else (None, None)
                ),
                request_count,
            )


@model
def latency_percentiles(t):
    for api_id, rows in c.group_by_api(
        row for row in t.requests if row.duration_ms is not None
    ).items():
        latencies, n = sorted(row.duration_ms for row in rows), len(rows)
        rank_bounds = [
            (max(1, floor((q - 0.01) * n)), min(n, ceil((q + 0.01) * n)))
            for q in (0.5, 0.95, 0.99)
        ]
        yield api_id, n, *(
            RangeMatcher(latencies[low - 1], latencies[high - 1])
            for low, high in rank_bounds
        )

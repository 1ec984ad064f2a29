"""Reference model for the job that validates each API's configuration."""

from tests.models import common as c
from tests.models.common import model

INT, BIGINT = 2**31, 2**63
CONNECTOR_ALLOWED_VALUES = {
    "behavior.on.error": "FAIL IGNORE",
    "output.data.format": "JSON_SR AVRO PROTOBUF",
    "field.encryption.enabled": bool,
    "adaptive.polling.enabled": bool,
    "circuit.breaker.failure.threshold": range(1, 101),
    "circuit.breaker.recovery.time.ms": range(5000, 300_001),
}
API_ALLOWED_VALUES = {
    "http.request.method": "GET POST",
    "http.offset.mode": (
        "SIMPLE_INCREMENTING CHAINING CURSOR_PAGINATION SNAPSHOT_PAGINATION ODATA_PAGINATION"
    ),
    "odata.token.mode": "FULL_URL TOKEN_ONLY",
    "http.response.schema.enforce": "STRICT NONE",
    "max.retries": range(INT),
    "retry.backoff.ms": range(1, INT),
    "retry.backoff.policy": "CONSTANT_VALUE EXPONENTIAL_WITH_JITTER",
    "http.connect.timeout.ms": range(1, INT),
    "http.request.timeout.ms": range(1, INT),
    "request.interval.ms": range(1, BIGINT),
    "odata.nextlink.poll.interval.ms": range(-BIGINT, BIGINT),
    "odata.deltalink.poll.interval.ms": range(-BIGINT, BIGINT),
}
POINTER_KEY_BY_OFFSET_MODE = {
    "CHAINING": "offset",
    "SNAPSHOT_PAGINATION": "offset",
    "CURSOR_PAGINATION": "next.page",
}
PARENT_CHILD_KEY = "api.chaining.parent.child.relationship"


def is_allowed(value, allowed):
    if isinstance(allowed, range):
        return c.integer(value) is not None and c.integer(value) in allowed
    return (
        value.lower() in ("true", "false")
        if allowed is bool
        else value in allowed.split()
    )


def is_valid_chain(chain_spec, api_names):
    parents = dict(
        map(c.trim, entry.split(":", 1))
        for entry in chain_spec.split(",")
        if ":" in entry
    )
    frontier = set(parents)
    for _ in parents:
        frontier = {parents[name] for name in frontier} & parents.keys()
    return not frontier and {*parents, *parents.values()} <= set(api_names)


@model
def api_start_check(t):
    for revision, config in t.revisions.items():
        api_count = c.integer(config.get("apis.num", "1")) or 0
        api_names = [
            f"api{n}" for n in range(1, api_count + 1 if api_count <= 15 else 0)
        ]
        for name in api_names:
            rules = CONNECTOR_ALLOWED_VALUES | {
                f"{name}.{key}": allowed for key, allowed in API_ALLOWED_VALUES.items()
            }
            invalid_keys = [
                key
                for key in rules
                if key in config and not is_allowed(config[key], rules[key])
            ]
            invalid_keys += [
                key
                for key in (f"{name}.http.api.path", f"{name}.topics")
                if not c.trim(config.get(key))
            ]
            mode = config.get(f"{name}.http.offset.mode")
            next_link_key = f"{name}.odata.nextlink.field"
            pointer_key = (
                f"{name}.http.{POINTER_KEY_BY_OFFSET_MODE.get(mode)}.json.pointer"
            )
            invalid_keys += [pointer_key] * (
                mode in POINTER_KEY_BY_OFFSET_MODE and not config.get(pointer_key)
            )
            invalid_keys += [next_link_key] * (
                mode == "ODATA_PAGINATION" and next_link_key not in config
            )
            invalid_keys += [PARENT_CHILD_KEY] * (
                not is_valid_chain(config.get(PARENT_CHILD_KEY, ""), api_names)
            )
            yield *revision, name, sorted(invalid_keys), not invalid_keys

"""Compile a rule set into expressions once and reuse them across batches.

Building the expressions for a few dozen rules takes about ten thousand JVM calls, which is slower
than running a small batch.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, wraps

from pyspark.sql import DataFrame

from feedmill.functions.json_values import Json
from feedmill.functions.templates import environment

Transform = Callable[[DataFrame], DataFrame]

_MAX_CACHED_RULE_SETS = 16


@dataclass(frozen=True)
class _RulesCacheKey:
    """Cache key comparing rules by repr, to distinguish 1 from True and detect mutated lists."""

    text: str
    rules: tuple = field(compare=False)


def compiled(build: Callable[..., Transform]) -> Callable[..., Transform]:
    """Cache the transforms returned by `build(document, *rules)` for recently used rule sets.

    A transform is rebuilt if its rules or the variables available to templates change. It must
    defer the current time and random seeds to the query that runs it.
    """

    @lru_cache(maxsize=_MAX_CACHED_RULE_SETS)
    def build_cached(document: Json, cache_key: _RulesCacheKey) -> Transform:
        return build(document, *cache_key.rules)

    @wraps(build)
    def wrapper(document: Json, *rules: object) -> Transform:
        return build_cached(
            document, _RulesCacheKey(repr((rules, environment())), rules)
        )

    return wrapper

"""Paths into JSON values: RFC 6901 pointers and dotted paths, static or read from a column."""

import json
import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.text import matches_whole, null_if_empty

ARRAY_INDEX_PATTERN = r"0|[1-9][0-9]{0,8}"

# Schema of a path column. `direct` holds the steps in Spark's path syntax, if it can express them.
PATH_TYPE = "struct<direct: string, steps: array<struct<name: string, index: int>>>"


class PathStep(NamedTuple):
    """A path segment that selects element `index` of an array, or member `name` of other values.

    A step without a name is a no-op on non-array values.
    """

    name: str | None
    index: int | None = None

    @property
    def direct(self) -> str | None:
        """The step in Spark's path syntax, or None if that syntax cannot express it.

        Spark supports neither escapes nor steps whose meaning depends on the value's type.
        """
        return (
            f'["{self.name}"]' if self.index is None and '"' not in self.name else None
        )


# A path is a static tuple of steps, a column of `PATH_TYPE`, or None, which matches nothing.
Path = tuple[PathStep, ...] | Column | None


def pointer(text: str) -> Path:
    """Parse a JSON pointer into steps. The leading slash is optional; '' is the document root."""
    tokens = text.removeprefix("/").split("/") if text else []
    return tuple(
        PathStep(
            token.replace("~1", "/").replace("~0", "~"),
            int(token) if re.fullmatch(ARRAY_INDEX_PATTERN, token) else None,
        )
        for token in tokens
    )


def parse_dotted_path(text: str) -> Path:
    """Parse a dotted path such as `lines[0].sku` into steps.

    Indexes are ignored on non-array values. A path with a non-numeric index matches nothing.
    """
    steps = []
    for part in text.split("."):
        name, indexes = re.fullmatch(r"(?s)(.*?)((?:\[[^\[\]]*\])*)", part).groups()
        if name or not indexes:
            steps.append(PathStep(name))
        for index in re.findall(r"\[([^\]]*)\]", indexes):
            if not re.fullmatch(r"0*[0-9]{1,9}", index):
                return None
            steps.append(PathStep(None, int(index)))
    return tuple(steps)


def parse_pointer_column(text: Column, *, empty_is_root: bool = False) -> Column:
    """Parse a column of JSON pointers into a path column.

    A null or empty pointer matches nothing, or the root if `empty_is_root` is set. Add the result
    to the table that holds the pointers to avoid parsing them again for every record.
    """
    steps = F.transform(
        F.split(F.regexp_replace(null_if_empty(text), r"\A/", ""), "/"),
        lambda token: _make_step(
            unescape_token(token),
            F.when(matches_whole(token, ARRAY_INDEX_PATTERN), token.cast("int")),
        ),
    )
    return _build_path(F.coalesce(steps, F.array()) if empty_is_root else steps)


def member_path_column(names: Column) -> Column:
    """Build a path column from an array of member names, never treating them as array indexes."""
    return _build_path(
        F.transform(names, lambda name: _make_step(name, F.lit(None).cast("int")))
    )


def as_column(path: Path) -> Column:
    """Convert any path to a column of `PATH_TYPE`."""
    if isinstance(path, Column):
        return path
    fields = {}
    if path is not None:
        direct = [step.direct for step in path]
        fields = {
            "direct": None if None in direct else "".join(direct),
            "steps": [step._asdict() for step in path],
        }
    return F.from_json(F.lit(json.dumps(fields)), PATH_TYPE)


def is_root(path: Path) -> bool:
    """Return whether the path is static and has no steps."""
    return isinstance(path, tuple) and not path


def join(first: Path, second: Path) -> Path:
    """Concatenate two paths."""
    if is_root(first):
        return second
    if isinstance(first, tuple) and isinstance(second, tuple):
        return first + second
    return _build_path(F.concat(as_column(first)["steps"], as_column(second)["steps"]))


def escape_token(name: Column) -> Column:
    """Escape a member name for use in a JSON pointer."""
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def unescape_token(token: Column) -> Column:
    """Unescape a JSON pointer token into a member name."""
    return F.replace(F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~"))


def is_malformed_pointer(text: Column) -> Column:
    """Return whether a non-empty pointer lacks its leading slash or has an invalid escape."""
    return text.rlike(r"\A[^/]|~[^01]")


def _make_step(name: Column, index: Column) -> Column:
    return F.named_struct(F.lit("name"), name, F.lit("index"), index)


def _build_path(steps: Column) -> Column:
    to_path_struct = F.expr(
        """steps -> named_struct('direct', aggregate(steps, '', (route, step) ->
            if(step.index IS NULL AND NOT contains(step.name, '"'),
               route || '["' || step.name || '"]', NULL)
        ), 'steps', steps)"""
    )
    return F.get(F.call_function("transform", F.array(steps), to_path_struct), 0)

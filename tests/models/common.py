"""Shared model helpers: in-memory tables and JSON parsing that preserves numeric literals."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace
from urllib.parse import unquote_plus

import pyarrow.parquet as pq

MODELS = {}
ANY = ...
MISSING = object()
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def model(function):
    """Register a function as the reference model for the job with the same name."""
    MODELS[function.__name__] = function
    return function


class Number(Decimal):
    """A JSON number that preserves its original literal in `written`."""

    def __new__(cls, written):
        instance = super().__new__(cls, written)
        instance.written = written
        return instance


def parse(body):
    """Parse a JSON string, returning MISSING if the input is None or invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            body, parse_int=Number, parse_float=Number, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return MISSING


def compact(value):
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.written
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=False)
    )


def is_absent(value):
    return value is None or value is MISSING


def text(value):
    return (
        None
        if is_absent(value)
        else value if isinstance(value, str) else compact(value)
    )


def kind(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        Number: "number",
        bool: "boolean",
    }
    return "null" if is_absent(value) else type_names[type(value)]


def instance_or_none(value, python_type):
    return value if isinstance(value, python_type) else None


def get_member(value, *keys):
    for key in keys:
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def get_by_pointer(value, pointer):
    if not pointer:
        return MISSING
    for token in pointer.removeprefix("/").split("/"):
        if isinstance(value, list) and re.fullmatch("0|[1-9][0-9]*", token):
            value = value[int(token)] if int(token) < len(value) else MISSING
        else:
            value = get_member(value, token.replace("~1", "/").replace("~0", "~"))
    return value


def get_by_path(value, path):
    for segment in path.split("."):
        name, bracket, index = segment.rstrip("]").partition("[")
        value = get_member(value, name)
        if bracket and not index.isdigit():
            return MISSING
        if bracket and isinstance(value, list):
            value = value[int(index)] if int(index) < len(value) else MISSING
    return value


def within(value, bits=64):
    return (
        value
        if value is not None and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def integer(string):
    return (
        within(int(string)) if string and re.fullmatch("[+-]?[0-9]+", string) else None
    )


def loose_integer(value):
    return (
        within(int(value))
        if isinstance(value, Number)
        else integer(instance_or_none(value, str))
    )


def number(value):
    return float(value) if isinstance(value, Number) else None


def loose_number(value):
    is_decimal = isinstance(value, str) and re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?", value
    )
    return float(value) if is_decimal else number(value)


def instant(value):
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    try:
        return (
            datetime.fromisoformat(value.upper())
            if re.fullmatch(pattern, value.upper())
            else None
        )
    except (AttributeError, ValueError):
        return None


def to_epoch_micros(timestamp):
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def trim(string):
    return string and string.strip("".join(map(chr, range(33))))


def first(*values):
    return next((value for value in values if value is not None), None)


def decode(string):
    return None if re.search("%(?![0-9a-fA-F]{2})", string) else unquote_plus(string)


def parse_url_params(url):
    pairs = (
        param.split("=", 1) for param in url.split("#")[0].partition("?")[2].split("&")
    )
    decoded = [
        [decode(component) for component in pair] for pair in pairs if len(pair) == 2
    ]
    return dict(pair for pair in decoded if None not in pair)


def join_url(base, path):
    slash_count = base.endswith("/") + path.startswith("/")
    return base + ("/" + path, path, path[1:])[slash_count]


def cut(payload):
    return (
        payload[:10240] + "...[truncated]"
        if payload and len(payload) > 10240
        else payload
    )


def ok(row):
    return row.status_code is not None and 200 <= row.status_code <= 299


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_api(rows):
    return group_by(rows, lambda row: row.api_id)


class Tables:
    """In-memory tables from a data directory, deduplicated and sorted in event order."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)
        self.apis = {api.api_id: api for api in self._read("api_configs", "api_id")}
        self.requests = self._read("request_log", "ts", "request_id")
        self.responses = self._read("api_responses", "requested_at", "response_id")
        self.records = self._read("api_records", "emitted_at", "record_id")
        self.commits = self._read("offset_commits", "committed_at", "commit_id")
        self.sealed = self._read("sealed_values", "value_id")
        self.mappings = self._read("field_mappings", "mapping_id")
        self.filters = self._read("filter_rules", "rule_id")
        self.fields = self._read("record_schemas", "field_id")
        self.options = {row.api_id: row for row in self._read("api_options", "api_id")}
        self.last_commit = {commit.api_id: commit for commit in self.commits}
        for row in self.requests + self.responses + self.records:
            row.api = self.apis.get(row.api_id)
        for row in self.records:
            row.json = parse(row.payload)
        for row in self.responses:
            row.json = parse(row.body) if ok(row) else MISSING
            pointer = row.api and row.api.data_pointer
            data = get_by_pointer(row.json, pointer) if pointer else row.json
            row.items = (
                []
                if is_absent(data) or not row.api
                else first(instance_or_none(data, list), [data])
            )

    @cached_property
    def pages(self):
        return [row for row in self.responses if row.api and row.json is not MISSING]

    @cached_property
    def revisions(self):
        key_columns = ("connector_id", "revision", "setting_key")
        settings_by_revision = {}
        for table in ("connector_settings", "extra_settings"):
            for row in self._read(table, *key_columns):
                get_settings = (
                    settings_by_revision.setdefault
                    if table == "connector_settings"
                    else settings_by_revision.get
                )
                settings = get_settings((row.connector_id, row.revision), {})
                if row.setting_value is not None:
                    settings.setdefault(row.setting_key, row.setting_value)
        return settings_by_revision

    def option(self, api_id, name, default=None, low=None, high=float("inf")):
        value = getattr(self.options.get(api_id), name, None)
        return (
            default
            if value is None or low is not None and not low <= value <= high
            else value
        )

    def pages_where(self, setting, *values):
        return [page for page in self.pages if getattr(page.api, setting) in values]

    def objects(self, entity=None):
        return [
            r
            for r in self.records
            if isinstance(r.json, dict) and entity in (None, r.entity)
        ]

    def _read(self, table_name, *key_columns):
        rows = pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
        rows_by_key = {
            tuple(row[column] for column in key_columns): row for row in rows
        }
        return [SimpleNamespace(**rows_by_key[key]) for key in sorted(rows_by_key)]

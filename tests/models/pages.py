"""Reference models for the jobs that process API responses."""

import re
import struct
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import count, pairwise
from urllib.parse import quote_plus

from tests.models import aes
from tests.models import common as c
from tests.models.common import (
    ANY,
    MISSING,
    first,
    get_member,
    model,
    ok,
    instance_or_none,
    text,
    trim,
)
from tests.models.records import get_api_rules, schema_violations, varint, zigzag

NUMBERED_PAGINATION_TYPES = ("OFFSET_LIMIT", "PAGE_SIZE")
TOTAL_COUNT_FIELDS = (
    "total",
    "totalCount",
    "total_count",
    "totalElements",
    "total_elements",
)


class EncryptedRecordMatcher:
    """Match a message value that equals the record with the API's encryption rules applied."""

    def __init__(self, record, api):
        self.record = record
        self.rules = get_api_rules(api)

    def __eq__(self, value):
        if self.record is None or isinstance(self.record, str):
            return value == self.record
        actual = c.parse(value)
        expected = c.parse(c.compact(self.record))
        for path, cipher in sorted(self.rules.items()):
            *parents, name = path.split(".")
            plaintext = text(get_member(expected, *parents, name))
            ciphertext = get_member(actual, *parents, name)
            if plaintext is not None:
                is_supported = cipher in ("AES_GCM", "RANDOM", "DETERMINISTIC")
                get_member(expected, *parents)[name] = (
                    ciphertext if is_supported else None
                )
                if is_supported and (
                    aes.decrypt_text(ciphertext),
                    ciphertext == aes.encrypt_text(plaintext),
                ) != (plaintext, cipher == "DETERMINISTIC"):
                    return False
        return c.compact(actual) == c.compact(expected)

    def __repr__(self):
        return f"Protected({c.compact(self.record)}, {self.rules})"


def same_json(left, right):
    if c.kind(left) != c.kind(right):
        return False
    if isinstance(left, dict):
        return left.keys() == right.keys() and all(
            same_json(left[k], right[k]) for k in left
        )
    if isinstance(left, list):
        return len(left) == len(right) and all(map(same_json, left, right))
    return left == right


def items(pages):
    return [(page, seq, item) for page in pages for seq, item in enumerate(page.items)]


def get_record_key(item):
    return text(get_member(item, "id"))


def runs(pages):
    return c.group_by(pages, lambda page: (page.api_id, page.run_id)).items()


def get_first_member(page, names, python_type):
    return first(
        *(instance_or_none(get_member(page.json, name), python_type) for name in names)
    )


def page_rows(page):
    rows = get_first_member(
        page, ("data", "items", "results", "records", "content"), list
    )
    return None if rows is None else len(rows)


def has_more(page):
    flag = get_first_member(
        page, ("has_more", "hasMore", "more", "has_next", "hasNext"), bool
    )
    return first(
        flag,
        page_rows(page) is None
        or page_rows(page) >= (page.api.page_size if page.api else 100),
    )


def whole_total(page):
    return first(
        *(
            c.loose_integer(instance_or_none(get_member(page.json, name), c.Number))
            for name in TOTAL_COUNT_FIELDS
        )
    )


def is_page_number(page, page_index):
    is_offset_based = page.api.pagination_type == "OFFSET_LIMIT"
    param_value = c.parse_url_params(page.request_url).get(
        "offset" if is_offset_based else "page"
    )
    return c.integer(param_value) == (
        page_index * page.api.page_size if is_offset_based else page_index + 1
    )


def get_link(page, name):
    return trim(instance_or_none(get_member(page.json, name), str)) or None


def parse_odata_link(page):
    """Return the page's OData link as (link, link type, token parameter name, token)."""
    api = page.api
    link = get_link(page, api.next_link_field) or get_link(page, api.delta_link_field)
    for link_type, token_param in (
        ("NEXTLINK", api.skip_token_param),
        ("DELTALINK", api.delta_token_param),
    ):
        if match := re.search(re.escape(token_param) + "=([^&]+)", link or ""):
            return link, link_type, token_param, first(c.decode(match[1]), match[1])
    return link, "UNKNOWN", None, None


def strip_origin(link):
    match = re.match("(?is)https?://[^/?#]*([^#]*)", link or "")
    return match[1] if match else link


def follow_page_links(start_page, pages, get_page_key, get_next_key, max_pages=None):
    """Follow pagination links, yielding (hop, page, next URL or cursor, stop reason or None)."""
    visited_ids, page, stop_reason = [], start_page, None
    while page and not stop_reason:
        visited_ids.append(page.response_id)
        next_page = next(
            (p for p in pages if get_page_key(p) == get_next_key(page)), None
        )
        if get_next_key(page) is None:
            stop_reason = "END"
        elif max_pages is not None and len(visited_ids) >= max_pages:
            stop_reason = "CAP"
        elif next_page is None:
            stop_reason = "GAP"
        elif next_page.response_id in visited_ids:
            stop_reason = "LOOP"
        yield len(visited_ids) - 1, page, get_next_key(page), stop_reason
        page = next_page


@model
def ingest_to_topics(t):
    for page, seq, item in items(
        p for p in t.pages if p.api.offset_mode != "ODATA_PAGINATION"
    ):
        api = page.api
        url = c.join_url(api.base_url, api.api_path)
        offset = text(c.get_by_pointer(item, api.offset_pointer))
        yield page.response_id, seq, api.api_id, api.topic, url, offset, EncryptedRecordMatcher(
            item, api
        )


@model
def odata_ingest(t):
    for page, seq, item in items(t.pages_where("offset_mode", "ODATA_PAGINATION")):
        link, _, _, token = parse_odata_link(page)
        offset = (
            token
            if token and page.api.token_mode == "TOKEN_ONLY"
            else strip_origin(link)
        )
        yield (
            page.response_id,
            seq,
            page.api_id,
            page.api.topic,
            get_record_key(item),
            offset,
            EncryptedRecordMatcher(item, page.api),
        )


@model
def stream_ingest_restart(t):
    for page, seq, item in items(t.pages):
        value = EncryptedRecordMatcher(item, page.api)
        yield (
            page.response_id,
            seq,
            page.api_id,
            page.api.topic,
            page.requested_at,
            get_record_key(item),
            value,
        )


@model
def snapshot_incremental_load(t):
    for page, seq, item in items(t.pages_where("offset_mode", "SNAPSHOT_PAGINATION")):
        commit = t.last_commit.get(page.api_id)
        stored_offset = first(commit and commit.offset_value, page.api.initial_offset)
        offset = trim(text(c.get_by_pointer(item, page.api.offset_pointer)))
        int_offsets = c.integer(offset), c.integer(stored_offset)
        if (
            not offset
            or not stored_offset
            or (
                offset > stored_offset
                if None in int_offsets
                else int_offsets[0] > int_offsets[1]
            )
        ):
            yield page.response_id, seq, page.api_id, offset, stored_offset


@model
def chained_ingest(t):
    pages_by_api = c.group_by_api(t.pages)
    for api in t.apis.values():
        parent_response_ids = {}
        for page, _, item in items(pages_by_api.get(api.parent_api_id, ())):
            parent_response_ids.setdefault(
                text(c.get_by_pointer(item, api.chaining_pointer)), page.response_id
            )
        for page, seq, item in items(pages_by_api.get(api.api_id, ())):
            if (
                page.parent_value is not None
                and page.parent_value in parent_response_ids
            ):
                parent = (
                    api.parent_api_id,
                    page.parent_value,
                    parent_response_ids[page.parent_value],
                )
                yield page.response_id, seq, api.api_id, api.topic, get_record_key(
                    item
                ), *parent


@model
def checked_ingest(t):
    pages_by_api = c.group_by_api(t.pages)
    for api in t.apis.values():
        records = [item for _, _, item in items(pages_by_api[api.api_id])]
        entity = api.entity if api.schema_enforce == "STRICT" else None
        valid_records = [
            item for item in records if not schema_violations(t, entity, item)
        ]
        dedup_keys = {
            (first(get_record_key(item), i), text(get_member(item, "updated_at")))
            for i, item in enumerate(valid_records)
        }
        yield (
            api.api_id,
            len(records),
            len(records) - len(valid_records),
            len(valid_records) - len(dedup_keys),
            len(dedup_keys),
        )


@model
def multi_api_error_policy(t):
    halted_at, outcome_counts = {}, Counter()
    for row in (row for row in t.responses if row.api):
        task = row.api.connector_id, row.api.task_no
        outcome = (
            "delivered"
            if ok(row)
            else "fatal" if row.api.on_error == "FAIL" else "ignored"
        )
        outcome_counts[row.api_id, "halted" if task in halted_at else outcome] += 1
        if outcome == "fatal":
            halted_at.setdefault(task, row.requested_at)
    for api in t.apis.values():
        task = api.connector_id, api.task_no
        counts = [
            outcome_counts[api.api_id, outcome]
            for outcome in ("delivered", "ignored", "fatal", "halted")
        ]
        yield api.api_id, *task, *counts, halted_at.get(task)


def category(row):
    status = row.status_code or 0
    message = (row.error_message or "").lower()
    is_network_error = row.error_class in (
        "ConnectException",
        "SocketTimeoutException",
        "UnknownHostException",
    )
    is_config_error = row.error_class in (
        "IllegalArgumentException",
        "IllegalStateException",
    )
    rules = [
        ("DATA_FORMAT", ok(row)),
        ("AUTHENTICATION", status in (401, 403)),
        ("RATE_LIMIT", status == 429),
        ("CLIENT_ERROR", 400 <= status < 500),
        (
            "TRANSIENT",
            status >= 500
            or is_network_error
            or re.search("connection|timeout", message),
        ),
        ("DATA_FORMAT", re.search("json|parse|format", message)),
        ("CONFIGURATION", is_config_error or re.search("config|invalid", message)),
    ]
    return next((name for name, applies in rules if applies), "UNKNOWN")


@model
def dead_letter_export(t):
    for row in t.responses:
        if (api := row.api) and (
            not ok(row) or (trim(row.body) and row.json is MISSING)
        ):
            timestamp_ms = c.to_epoch_micros(row.requested_at) // 1000
            yield (
                row.response_id,
                f"{api.connector_name}-dlq",
                f"{api.connector_name}_{api.task_no}_{timestamp_ms}",
                api.topic,
                category(row),
                ANY,
                ANY,
                row.status_code,
                row.request_url,
                c.cut(row.body),
                timestamp_ms,
                row.retry_count or 0,
                api.connector_name,
                api.task_no,
            )


@model
def split_rejects(t):
    for row in t.responses:
        rules = {
            "UNCONFIGURED": not row.api,
            "REQUEST_FAILED": not ok(row),
            "NO_BODY": not trim(row.body),
            "DATA_FORMAT": row.json is MISSING,
            "NO_DATA": not row.items,
        }
        outcome = next((name for name, applies in rules.items() if applies), "DATA")
        yield (
            row.response_id,
            row.api_id,
            outcome,
            outcome not in ("NO_BODY", "NO_DATA", "DATA"),
            len(row.items),
        )


@model
def explode_records(t):
    for page, seq, item in items(t.pages):
        field_count = len(item) if isinstance(item, dict) else None
        yield page.response_id, seq, page.api_id, c.kind(
            item
        ), field_count, get_record_key(item), ANY


@model
def order_feed_transform(t):
    conversions = {
        "order_id": ("id", c.loose_integer),
        "order_date": ("updated_at", c.instant),
        "amount": ("total_price", c.loose_number),
    }
    for page, seq, item in items(t.pages_where("entity", "order")):
        if get_member(item, "status") == "paid":
            converted = {
                name: convert(get_member(item, source))
                for name, (source, convert) in conversions.items()
            }
            cast_errors = sorted(
                n
                for n in converted
                if converted[n] is None
                and not c.is_absent(get_member(item, conversions[n][0]))
            )
            string_values = text(get_member(item, "currency")), text(
                get_member(item, "customer", "email")
            )
            yield page.response_id, seq, page.api_id, *converted.values(), *string_values, cast_errors, "shop", ANY


@model
def odata_delta_upsert(t):
    changes = items(t.pages_where("offset_mode", "ODATA_PAGINATION"))
    for (api_id, key), (page, item) in {
        (p.api_id, get_record_key(i)): (p, i) for p, _, i in changes
    }.items():
        if key is not None and "@removed" not in item:
            attributes = text(get_member(item, "name")), c.loose_number(
                get_member(item, "revenue")
            )
            yield api_id, key, *attributes, page.response_id, page.requested_at


@model
def snapshot_record_diff(t):
    for api_id, pages in c.group_by_api(
        t.pages_where("offset_mode", "SNAPSHOT_PAGINATION")
    ).items():
        for prev_page, page in pairwise(pages):
            old, new = (
                {get_record_key(item): item for item in p.items}
                for p in (prev_page, page)
            )
            for key in (old.keys() | new.keys()) - {None}:
                if not same_json(old.get(key), new.get(key)):
                    change_type = (
                        "ADDITION"
                        if key not in old
                        else "REMOVAL" if key not in new else "MODIFICATION"
                    )
                    yield page.response_id, key, api_id, prev_page.response_id, change_type


@model
def record_offsets(t):
    for pages in c.group_by_api(
        t.pages_where("offset_mode", "SIMPLE_INCREMENTING", "CHAINING")
    ).values():
        api = pages[0].api
        offset = api.initial_offset or ""
        for row_number, (page, seq, item) in enumerate(items(pages), 1):
            offset = trim(text(c.get_by_pointer(item, api.offset_pointer))) or offset
            incremented_offset = str((c.integer(api.initial_offset) or 0) + row_number)
            yield (
                page.response_id,
                seq,
                api.api_id,
                offset if api.offset_mode == "CHAINING" else incremented_offset,
            )


@model
def restart_request_plan(t):
    for api in (api for api in t.apis.values() if api.parent_api_id is None):
        commit = t.last_commit.get(api.api_id)
        candidate_offsets = [commit and commit.offset_value, api.initial_offset]
        offset = first(*candidate_offsets, "")
        if api.offset_mode == "SIMPLE_INCREMENTING":
            offset = first(
                *(value for value in candidate_offsets if c.integer(value) is not None),
                "0",
            )
        templates = api.api_path, api.request_params or ""
        path, query = (template.replace("${offset}", offset) for template in templates)
        if api.offset_mode == "ODATA_PAGINATION" and offset:
            if api.token_mode == "TOKEN_ONLY":
                path += f"{'&' if '?' in path else '?'}{api.skip_token_param}={offset}"
            elif offset.startswith("/"):
                path = offset
        params = [
            "=".join(map(trim, pair.split("=", 1)))
            for pair in query.split("&")
            if "=" in pair
        ]
        placeholders = {
            name
            for template in templates
            for name in re.findall(r"\$\{([^}]+)\}", template)
        }
        yield (
            api.api_id,
            offset,
            api.http_method,
            c.join_url(api.base_url, path),
            params,
            sorted(placeholders - {"offset"}),
        )


@model
def stream_paged_offsets(t):
    pages_by_api = c.group_by_api(t.pages)
    for api in (
        api for api in t.apis.values() if api.offset_mode == "CURSOR_PAGINATION"
    ):
        commit = t.last_commit.get(api.api_id)
        if new_pages := [
            p
            for p in pages_by_api[api.api_id]
            if not commit or p.requested_at > commit.committed_at
        ]:
            cursor = trim(
                text(c.get_by_pointer(new_pages[-1].json, api.next_page_pointer))
            )
            yield api.api_id, len(new_pages), new_pages[-1].response_id, cursor or None
        else:
            yield api.api_id, 0, None, commit and commit.offset_value


@model
def counted_page_read(t):
    for run_key, pages in runs(
        p
        for p in t.pages_where("pagination_type", *NUMBERED_PAGINATION_TYPES)
        if p.api.page_size > 0
    ):
        for page_index in range(pages[0].api.max_pages):
            page = next(
                (page for page in pages if is_page_number(page, page_index)), None
            )
            if page:
                yield *run_key, page_index, page.response_id, has_more(page), len(
                    page.items
                )
            if not page or not has_more(page):
                break


@model
def missing_page_requests(t):
    for run_key, pages in runs(
        p
        for p in t.pages_where("pagination_type", *NUMBERED_PAGINATION_TYPES)
        if p.api.page_size > 0
    ):
        pages_with_total = [
            page
            for page in pages
            if get_first_member(page, TOTAL_COUNT_FIELDS, c.Number) is not None
        ]
        api = pages[0].api
        page_size = pages[0].api.page_size
        for page_index in count():
            if (
                not pages_with_total
                or page_index >= api.max_pages
                or page_index * page_size
                >= get_first_member(pages_with_total[-1], TOTAL_COUNT_FIELDS, c.Number)
            ):
                break
            if not any(is_page_number(page, page_index) for page in pages):
                yield *run_key, page_index, build_page_url(
                    pages_with_total[-1], page_index
                )


def with_params(url, options=None, **params):
    def get_name_override(name):
        return getattr(options, f"{name}_param", None)

    other_params = {
        name: value
        for name, value in c.parse_url_params(url).items()
        if name not in params
    }
    pairs = sorted(
        (
            other_params
            | {
                trim(get_name_override(n)) and get_name_override(n) or n: v
                for n, v in params.items()
            }
        ).items()
    )
    query = "&".join(
        "=".join(quote_plus(str(part), "*") for part in pair) for pair in pairs
    )
    return re.split("[?#]", url)[0] + "?" + query.replace("~", "%7E")


def build_page_url(page, page_index, options=None):
    page_size = page.api.page_size
    if page.api.pagination_type == "OFFSET_LIMIT":
        return with_params(
            page.request_url, options, offset=page_index * page_size, limit=page_size
        )
    return with_params(page.request_url, options, page=page_index + 1, size=page_size)


def resolve_link(link, page):
    url = re.split("[?#]", page.request_url)[0]
    return (
        link and {"/": "/".join(url.split("/")[:3]), "?": url}.get(link[0], "") + link
    )


def link_header_target(page):
    values = [
        h["value"]
        for h in page.response_headers or ()
        if h and (h["name"] or "").lower() == "link"
    ]
    links = [
        link
        for v in values
        for link in re.findall(r"<([^>]+)> *; *rel *= *([^,;]+)", v or "")
    ]
    return next(
        (url for url, rel in links if rel.strip() in ("next", "'next'", '"next"')), None
    )


def odata_target(page):
    return resolve_link(get_link(page, page.api.next_link_field), page)


@model
def next_page_requests(t):
    default_cursors = {row[0]: row[2] for row in page_continuation(t)}
    for page in t.pages:
        api = page.api
        url = None
        page_size = page.api.page_size
        options = t.options.get(page.api_id)
        if api.offset_mode == "ODATA_PAGINATION":
            url = odata_target(page)
        elif api.pagination_type == "LINK_HEADER":
            url = resolve_link(link_header_target(page), page)
        elif api.pagination_type == "CURSOR" or api.offset_mode == "CURSOR_PAGINATION":
            pointer_cursor = text(c.get_by_pointer(page.json, api.next_page_pointer))
            cursor = (
                pointer_cursor
                if api.next_page_pointer
                else default_cursors[page.response_id]
            )
            url = cursor and with_params(
                page.request_url, options, cursor=cursor, limit=page_size
            )
        elif (
            api.pagination_type in NUMBERED_PAGINATION_TYPES
            and page_size > 0
            and has_more(page)
        ):
            offset, page_number = (
                c.integer(c.parse_url_params(page.request_url).get(name)) or 0
                for name in ("offset", "page")
            )
            next_index = max(
                1,
                (
                    offset // page_size + 1
                    if api.pagination_type == "OFFSET_LIMIT"
                    else page_number
                ),
            )
            url = next_index < api.max_pages and build_page_url(
                page, next_index, options
            )
        if url:
            yield page.response_id, page.api_id, page.run_id, url


@model
def next_poll_times(t):
    last_poll_times = {row.api_id: row.requested_at for row in t.responses}
    link_types = {
        page.api_id: parse_odata_link(page)[1]
        for page in t.pages_where("offset_mode", "ODATA_PAGINATION")
    }
    ready_parent_ids = {None, *(page.api_id for page in t.pages if page.items)}
    for api_id, api in t.apis.items():
        interval_ms = t.option(api_id, "request_interval_ms", 60_000, low=1)
        if prefix := {"NEXTLINK": "next", "DELTALINK": "delta"}.get(
            link_types.get(api_id)
        ):
            interval_ms = t.option(
                api_id, f"{prefix}_link_interval_ms", interval_ms, low=1
            )
        last_poll_at = last_poll_times.get(api_id)
        next_poll_at = last_poll_at and last_poll_at + timedelta(
            milliseconds=interval_ms
        )
        yield api_id, link_types.get(
            api_id
        ), interval_ms, last_poll_at, next_poll_at, api.parent_api_id in ready_parent_ids


@model
def pagination_progress(t):
    for run_key, pages in runs(
        t.pages_where("pagination_type", *NUMBERED_PAGINATION_TYPES)
    ):
        latest_id_by_url = {page.request_url: page.response_id for page in pages}
        pages = [
            page
            for page in pages
            if latest_id_by_url[page.request_url] == page.response_id
        ]
        record_count = sum(len(page.items) for page in pages)
        page_size = pages[0].api.page_size
        total = first(*map(whole_total, reversed(pages)))
        progress = (-1.0, -1)
        if (total or 0) > 0 and page_size > 0:
            progress = min(100.0, 100 * record_count / total), max(
                0, -((record_count - total) // page_size)
            )
        yield *run_key, len(pages), record_count, total, *progress, record_count / len(
            pages
        )


@model
def pagination_stats(t):
    responses_by_api = c.group_by_api(t.responses)
    for api_id in t.apis:
        rows = responses_by_api[api_id]
        successful_rows = list(filter(ok, rows))
        page_sizes = [len(row.items) for row in successful_rows if row.items]
        durations_ms = [
            row.duration_ms for row in successful_rows if row.duration_ms is not None
        ]
        yield (
            api_id,
            len(rows),
            len(successful_rows),
            sum(page_sizes),
            len(successful_rows) - len(page_sizes),
            min(page_sizes, default=0),
            max(page_sizes, default=0),
            *(
                sum(values) / max(len(values), 1)
                for values in (page_sizes, durations_ms)
            ),
            sum(row.retry_count or 0 for row in rows),
            100 * len(successful_rows) / len(rows) if rows else 100.0,
            rows[-1].error_message if rows and not ok(rows[-1]) else None,
        )


@model
def page_continuation(t):
    for page in (row for row in t.responses if row.json is not MISSING):
        cursor_fields = (
            "next_cursor",
            "nextCursor",
            "cursor",
            "next",
            "continuation_token",
        )
        raw_cursor = next(
            (
                v
                for name in cursor_fields
                if not c.is_absent(v := get_member(page.json, name))
            ),
            None,
        )
        cursor = (
            None if isinstance(raw_cursor, dict | list) else text(raw_cursor) or None
        )
        total = first(whole_total(page), page_rows(page))
        yield page.response_id, page.api_id, cursor, page_rows(page), has_more(
            page
        ), total


@model
def cursor_page_walk(t):
    def get_request_cursor(page):
        return c.parse_url_params(page.request_url).get("cursor")

    def get_next_cursor(page):
        return text(c.get_by_pointer(page.json, page.api.next_page_pointer)) or None

    for run_key, pages in runs(t.pages_where("pagination_type", "CURSOR")):
        start_page = next(
            (page for page in pages if get_request_cursor(page) is None), None
        )
        for hop, page, *continuation in follow_page_links(
            start_page,
            pages,
            get_request_cursor,
            get_next_cursor,
            pages[0].api.max_pages,
        ):
            yield *run_key, hop, page.response_id, *continuation


@model
def link_page_walk(t):
    for run_key, pages in runs(t.pages_where("pagination_type", "LINK_HEADER")):
        for hop, page, *continuation in follow_page_links(
            pages[0],
            pages,
            lambda p: p.request_url,
            link_header_target,
            pages[0].api.max_pages,
        ):
            yield *run_key, hop, page.response_id, *continuation


@model
def odata_page_walk(t):
    for run_key, pages in runs(t.pages_where("offset_mode", "ODATA_PAGINATION")):
        *_, (hop, last_page, _, stop_reason) = follow_page_links(
            pages[0], pages, lambda page: page.request_url, odata_target
        )
        delta_link = (
            get_link(last_page, last_page.api.delta_link_field)
            if stop_reason == "END"
            else None
        )
        yield (
            *run_key,
            hop + 1,
            len(pages) - hop - 1,
            last_page.response_id,
            "DELTA" if delta_link else stop_reason,
            delta_link,
        )


@model
def odata_next_request(t):
    for page in t.pages_where("offset_mode", "ODATA_PAGINATION"):
        (link, link_type, token_param, token), path = (
            parse_odata_link(page),
            page.api.api_path,
        )
        if token and page.api.token_mode == "TOKEN_ONLY":
            path += f"{'&' if '?' in path else '?'}{token_param}={token}"
        elif link:
            path = (
                path.split("?")[0] + link
                if link.startswith("?")
                else strip_origin(link)
            )
        yield page.response_id, page.api_id, link, link_type, token, path


def get_header(headers, name):
    return next(
        (h["value"] for h in headers or () if h and (h["name"] or "").lower() == name),
        None,
    )


def cache_key(row):
    return row.api_id, row.http_method.upper(), row.request_url


@model
def cache_ttl_lookup(t):
    cache = {}
    for row in t.responses:
        cache_control = (
            get_header(row.response_headers, "cache-control") or ""
        ).lower()
        is_eligible = first(row.status_code, 400) < 400 and len(row.body or "") <= 2**20
        is_cacheable = is_eligible and not re.search(
            "no-cache|no-store|private", cache_control
        )
        cached, ttl = cache.get(cache_key(row), (None, None))
        is_fresh = (
            cached
            and c.to_epoch_micros(row.requested_at)
            - c.to_epoch_micros(cached.requested_at)
            <= ttl * 10**6
        )
        outcome = "MISS" if not cached else "HIT" if is_fresh else "STALE"
        yield row.response_id, row.api_id, is_cacheable, outcome, cached and cached.response_id, ttl
        if is_cacheable:
            max_ages = [
                c.integer(d[8:])
                for d in map(trim, cache_control.split(","))
                if d.startswith("max-age=")
            ]
            cache[cache_key(row)] = row, first(*max_ages, 3600)


@model
def cache_stats(t):
    for api_id, rows in c.group_by(cache_ttl_lookup(t), lambda row: row[1]).items():
        outcome_counts = Counter(row[3] for row in rows)
        cacheable_count = sum(row[2] for row in rows)
        hits, total = outcome_counts["HIT"], len(rows)
        yield (
            api_id,
            hits,
            total - hits,
            outcome_counts["STALE"],
            hits / total,
            cacheable_count,
            total - cacheable_count,
        )


@model
def conditional_match(t):
    def parse_http_date(header_value):
        try:
            return datetime.strptime(header_value, "%a, %d %b %Y %H:%M:%S GMT").replace(
                tzinfo=UTC
            )
        except (TypeError, ValueError):
            return None

    cache = {}
    for row in t.responses:
        etag, modified_since = (
            get_header(row.request_headers, name)
            for name in ("if-none-match", "if-modified-since")
        )
        cached = cache.get(cache_key(row))
        outcome = "NO_ENTRY"
        if cached:
            last_modified = parse_http_date(
                get_header(cached.response_headers, "last-modified")
            )
            is_unmodified = (
                last_modified
                and parse_http_date(modified_since)
                and last_modified - parse_http_date(modified_since) <= timedelta(0)
            )
            etag_matches = etag is not None and etag == get_header(
                cached.response_headers, "etag"
            )
            outcome = (
                "ETAG_MATCH"
                if etag_matches
                else "NOT_MODIFIED" if is_unmodified else "MODIFIED"
            )
        if (etag, modified_since) != (None, None):
            yield row.response_id, row.api_id, cached and cached.response_id, outcome
        if ok(row):
            cache[cache_key(row)] = row


@model
def changed_responses(t):
    latest_by_key = {}
    for row in (row for row in t.responses if ok(row) and row.body is not None):
        etag = get_header(row.response_headers, "etag")
        prev_id, prev_etag, prev_body = latest_by_key.get(
            cache_key(row), (None, None, None)
        )
        if prev_body != row.body and (etag is None or etag != prev_etag):
            yield row.response_id, row.api_id, etag, prev_id
        latest_by_key[cache_key(row)] = row.response_id, etag, row.body


@model
def mask_sensitive_headers(t):
    for row in t.responses:
        for direction in ("request", "response"):
            for index, header in enumerate(getattr(row, f"{direction}_headers") or ()):
                name, value = (
                    (header["name"], header["value"]) if header else (None, None)
                )
                is_sensitive = bool(
                    re.search(
                        "authorization|token|key|secret|password|credential",
                        (name or "").lower(),
                    )
                )
                if is_sensitive:
                    masked_length = len(value or "") - 8
                    value = (
                        value[:4] + "*" * min(masked_length, 10) + value[-4:]
                        if masked_length > 0
                        else "***"
                    )
                yield row.response_id, direction, index, name, value, is_sensitive


class LengthMatcher(bytes):
    """Match any message of the same length, since random IVs prevent an exact comparison."""

    def __eq__(self, other):
        return len(self) == len(other)


def encode_binary_message(item, api, fields, is_avro):
    encrypted_record = c.parse(c.compact(item))
    result_type = bytes
    for path, cipher in sorted(get_api_rules(api).items()):
        *parents, name = path.split(".")
        if (
            plaintext := text(get_member(encrypted_record, *parents, name))
        ) is not None:
            is_supported = cipher in ("AES_GCM", "RANDOM", "DETERMINISTIC")
            get_member(encrypted_record, *parents)[name] = (
                aes.encrypt_text(plaintext) if is_supported else None
            )
            in_schema = any(field.field_name == path.split(".")[0] for field in fields)
            result_type = (
                LengthMatcher
                if is_supported and in_schema and cipher != "DETERMINISTIC"
                else result_type
            )
    message = b""
    for field_number, field in enumerate(fields, 1):
        value = get_member(encrypted_record, field.field_name)
        if c.is_absent(value) or c.kind(item[field.field_name]) != field.json_type:
            message += b"\0" * is_avro
            continue
        raw = text(value).encode()
        wire_type = 2
        data = (zigzag if is_avro else varint)(len(raw)) + raw
        if isinstance(value, c.Number | bool):
            wire_type, data = (
                (0, bytes([value]))
                if c.kind(value) == "boolean"
                else (1, struct.pack("<d", value))
            )
        message += (b"\2" if is_avro else varint(field_number << 3 | wire_type)) + data
    return result_type(message)


@model
def binary_ingest(t):
    fields_by_entity = c.group_by(t.fields, lambda field: field.entity)
    for page, seq, item in items(t.pages):
        api = page.api
        output_format = t.option(page.api_id, "output_format")
        if (
            output_format in ("AVRO", "PROTOBUF")
            and fields_by_entity[api.entity]
            and isinstance(item, dict)
        ):
            value = encode_binary_message(
                item, api, fields_by_entity[api.entity], output_format == "AVRO"
            )
            offset = text(c.get_by_pointer(item, api.offset_pointer))
            is_unencrypted = not trim(api.encryption_rules)
            values = value, value if is_unencrypted else None
            yield page.response_id, seq, api.api_id, api.topic, output_format, offset, *values


@model
def request_payloads(t):
    records_by_api = c.group_by_api(t.records)
    for api_id, api in t.apis.items():
        candidate_offsets = [
            getattr(t.last_commit.get(api_id), "offset_value", None),
            api.initial_offset,
        ]
        if api.offset_mode == "SIMPLE_INCREMENTING":
            candidate_offsets = [
                *(value for value in candidate_offsets if c.integer(value) is not None),
                "0",
            ]
        parent_values = {
            text(c.get_by_pointer(r.json, api.chaining_pointer))
            for r in records_by_api[api.parent_api_id]
        }
        for value in [None] if api.parent_api_id is None else parent_values - {None}:
            parent_name = getattr(t.apis.get(api.parent_api_id), "api_name", None)
            template_vars = {
                "offset": first(*candidate_offsets, ""),
                "parent_value": value,
                "parent_api_id": parent_name,
            }
            header_text, body = (
                re.sub(
                    r"\$\{([^}]+)\}",
                    lambda m: first(template_vars.get(m[1]), m[0]),
                    t.option(api_id, option_name, ""),
                )
                for option_name in ("header_template", "body_template")
            )
            headers = {"accept": "application/json"}
            for raw_header in header_text.split(
                t.option(api_id, "header_separator") or "|"
            ):
                name, colon, header_value = map(trim, raw_header.partition(":"))
                headers |= {name.lower(): header_value} if name and colon else {}
            header_lines = [f"{name}: {headers[name]}" for name in sorted(headers)]
            body = body if api.http_method == "POST" else None
            yield api_id, value or "", api.http_method, header_lines, body

"""Reference models for the jobs that process records and encrypted values."""

import re
import struct
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

from tests.models import aes
from tests.models import common as c
from tests.models.common import ANY, MISSING, get_member, model, instance_or_none, text


class CiphertextMatcher:
    """Matches any non-deterministic ciphertext that decrypts to the given plaintext."""

    def __init__(self, plaintext, key=aes.KEY):
        self.clear, self.key = plaintext, key

    def __eq__(self, stored):
        return aes.decrypt_text(
            stored, self.key
        ) == self.clear and stored != aes.encrypt_text(self.clear, self.key)


def expected_ciphertexts(plaintext, cipher, key=aes.KEY):
    deterministic = aes.encrypt_text(plaintext, key)
    return (
        (deterministic, len(deterministic), deterministic)
        if cipher == "DETERMINISTIC"
        else (CiphertextMatcher(plaintext, key), len(deterministic), None)
    )


def get_api_rules(api):
    rules = {}
    for entry in (api.encryption_rules or "").split(","):
        path, colon, cipher = map(c.trim, entry.partition(":"))
        scope = re.match(r"(api[0-9]+)\.", path)
        if colon and (not scope or scope[1] == api.api_name):
            rules[path[scope.end() if scope else 0 :]] = cipher.upper()
    return rules


def schema_violations(t, entity, value):
    def is_invalid(field):
        actual = get_member(value, field.field_name)
        return (
            field.is_required
            if c.is_absent(actual)
            else c.kind(actual) != field.json_type
        )

    fields = [field for field in t.fields if field.entity == entity]
    return (
        sorted(f.field_name for f in fields if is_invalid(f))
        if isinstance(value, dict)
        else ["$"]
    )


def matches(pattern, string):
    try:
        return bool(re.fullmatch(pattern, string))
    except re.error:
        return False


def strict_integer(value):
    return c.integer(value.written) if isinstance(value, c.Number) else None


def varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + varint(number >> 7)
    )


def zigzag(number):
    return varint(number * 2 if number >= 0 else -number * 2 - 1)


def join_mappings(t, *target_types):
    return [
        (r, m)
        for r in t.objects()
        for m in t.mappings
        if m.entity == r.entity and m.target_type in target_types
    ]


@model
def json_pointer_extract(t):
    pointers = (
        "/id",
        "customer/email",
        "/customer/address",
        "/lines/0/sku",
        "/meta/wind m~1s",
        "/meta/fw.rev",
        "/meta/~0drift",
        "/meta/samples/1",
        "/@odata.etag",
    )
    for row in t.records:
        for pointer in pointers:
            if (value := c.get_by_pointer(row.json, pointer)) is not MISSING:
                yield row.record_id, pointer, c.kind(value), instance_or_none(
                    value, str
                ), c.number(value)


@model
def typed_order_lines(t):
    for row in t.objects("order"):
        order = row.json
        customer = get_member(row.json, "customer")
        for line_index, line in enumerate(
            instance_or_none(get_member(order, "lines"), list) or ()
        ):
            yield (
                row.record_id,
                line_index,
                strict_integer(get_member(order, "id")),
                strict_integer(get_member(customer, "id")),
                instance_or_none(get_member(customer, "address", "city"), str),
                instance_or_none(get_member(order, "gift"), bool),
                instance_or_none(get_member(line, "sku"), str),
                c.number(get_member(line, "quantity")),
                c.number(get_member(line, "price")),
            )


@model
def sensor_feed_transform(t):
    for row in t.objects("reading"):
        values = [
            c.loose_number(get_member(row.json, name))
            for name in ("temperature", "humidity", "pressure")
        ]
        temperature, humidity, _ = values
        in_range = (
            None not in (temperature, humidity)
            and -50 <= temperature <= 80
            and 0 <= humidity <= 100
        )
        if in_range and get_member(row.json, "status") == "active":
            sensor_id = text(get_member(row.json, "sensor_id"))
            updated_at = c.instant(get_member(row.json, "updated_at"))
            quality = "good" if -20 < temperature < 60 else "questionable"
            yield row.record_id, row.api_id, sensor_id, updated_at, *values, quality, "outdoor"


@model
def lead_feed_transform(t):
    for row in t.objects("lead"):
        lead = defaultdict(
            lambda: None,
            {"phone": "unknown"} | {k: text(v) for k, v in row.json.items()},
        )
        if lead["email"] is not None and lead["status"] in (
            "New",
            "Working",
            "Qualified",
        ):
            person = {
                "name": {"given": lead["first_name"], "family": lead["last_name"]},
                "contact": {"email": lead["email"], "phone": lead["phone"]},
            }
            yield (
                row.record_id,
                row.api_id,
                lead["id"],
                lead["status"],
                person,
                "customer_data",
                ANY,
            )


@model
def avro_record_sink(t):
    def encode_string(value):
        return zigzag(len(value.encode())) + value.encode()

    for row in (row for row in t.objects("reading") if row.api):
        fields = [
            (strict_integer(get_member(row.json, "id")), zigzag),
            (instance_or_none(get_member(row.json, "sensor_id"), str), encode_string),
            (c.number(get_member(row.json, "temperature")), struct.Struct("<d").pack),
            (instance_or_none(get_member(row.json, "status"), str), encode_string),
        ]
        yield (
            row.record_id,
            row.api.topic,
            b"".join(b"\0" if v is None else b"\2" + encode(v) for v, encode in fields),
        )


@model
def protobuf_record_sink(t):
    def encode_string(tag, value):
        return (
            tag + varint(len(value.encode())) + value.encode()
            if isinstance(value, str)
            else b""
        )

    for row in (row for row in t.objects("lead") if row.api):
        score = c.number(get_member(row.json, "score"))
        parts = [
            encode_string(b"\x0a", get_member(row.json, "id")),
            encode_string(b"\x12", get_member(row.json, "email")),
            b"" if score is None else b"\x19" + struct.pack("<d", score),
            *(
                encode_string(b"\x22", tag)
                for tag in instance_or_none(get_member(row.json, "tags"), list) or ()
            ),
        ]
        yield row.record_id, row.api.topic, b"".join(parts)


@model
def map_fields(t):
    for row, rule in join_mappings(t, "string", None):
        value = c.get_by_path(row.json, rule.source_path)
        result = (
            ("MISSING", rule.default_value) if value is MISSING else ("JSON_NULL", None)
        )
        if (mapped := text(value)) is not None:
            if rule.value_template is not None:
                parts = rule.value_template.split("${value}")
                mapped = mapped.join(re.sub(r"\$\{[^}]+\}", "", part) for part in parts)
            is_invalid = (
                (rule.is_required and not mapped)
                or (
                    rule.match_pattern is not None
                    and not matches(rule.match_pattern, mapped)
                )
                or len(mapped) < rule.min_length
                or 0 < rule.max_length < len(mapped)
            )
            result = (
                ("INVALID", rule.default_value) if is_invalid else ("MAPPED", mapped)
            )
        yield row.record_id, rule.mapping_id, rule.target_path, *result


@model
def convert_types(t):
    for row, rule in join_mappings(t, "int", "integer", "long", "double", "boolean"):
        if not c.is_absent(value := c.get_by_path(row.json, rule.source_path)):
            converted = [None, None, None]
            if rule.target_type == "boolean":
                converted[2] = value is True or (
                    isinstance(value, str) and value.lower() == "true"
                )
            elif rule.target_type == "double":
                converted[1] = c.loose_number(value)
            else:
                converted[0] = c.within(
                    c.loose_integer(value), 64 if rule.target_type == "long" else 32
                )
            yield (
                row.record_id,
                rule.mapping_id,
                *converted,
                text(value) if c.first(*converted) is None else None,
            )


def to_decimal(value):
    return None if c.loose_number(value) is None else Decimal(value)


def evaluate_condition(rule, record):
    value = c.get_by_path(record, rule.field_path)
    op = rule.filter_op
    operands = rule.operands or []
    presence_checks = {
        "EXISTS": value is not MISSING,
        "NOT_EXISTS": value is MISSING,
        "IS_NOT_NULL": not c.is_absent(value),
    }
    if op in presence_checks or c.is_absent(value):
        return presence_checks.get(op, False)
    text_value = text(value)
    number = to_decimal(value)
    in_values = set(operands) - {None}
    operand, second_operand = (*operands, None, None)[:2]
    low = to_decimal(operand)
    high = to_decimal(second_operand)
    checks = {}
    if in_values:
        checks |= {"IN": text_value in in_values, "NOT_IN": text_value not in in_values}
    if operand is not None:
        checks |= {
            "EQUALS": text_value == operand,
            "CONTAINS": operand in text_value,
            "REGEX_MATCH": matches(operand, text_value),
        }
        checks |= {
            "NOT_EQUALS": text_value != operand,
            "NOT_CONTAINS": operand not in text_value,
        }
    if None not in (number, low):
        checks |= {"GREATER_THAN": number > low, "GREATER_EQUAL": number >= low}
        checks |= {"LESS_THAN": number < low, "LESS_EQUAL": number <= low}
        checks["BETWEEN"] = high is not None and low <= number <= high
    return checks.get(op, False)


@model
def filter_records(t):
    for (name, entity), rules in c.group_by(
        t.filters, lambda rule: (rule.filter_name, rule.entity)
    ).items():
        for row in t.objects(entity):
            passed = evaluate_condition(rules[0], row.json)
            for prev_rule, rule in zip(rules, rules[1:]):
                passed = (all if prev_rule.and_next else any)(
                    [passed, evaluate_condition(rule, row.json)]
                )
            if passed:
                yield name, row.record_id, row.api_id


@model
def render_templates(t):
    for row in t.objects("order"):
        paths = ("currency", "id", "customer.name", "notes", "status", "gift")
        currency, order_id, name, notes, status, gift = (
            text(c.get_by_path(row.json, path)) or "" for path in paths
        )
        lines = instance_or_none(get_member(row.json, "lines"), list) or [None]
        total = c.loose_number(get_member(row.json, "total_price"))
        quantity = c.loose_number(get_member(lines[0], "quantity"))
        emitted_date = row.emitted_at.date()
        yield (
            row.record_id,
            f"{currency.upper()}-{order_id}: {name.lower()} ({len(notes)})",
            "ship" if status == "paid" else "hold",
            "plain" if gift.lower() in ("", "false") else "wrap",
            total / quantity if quantity and total is not None else None,
            f"{emitted_date - timedelta(1)}..{emitted_date + timedelta(1)}",
        )


@model
def enrich_records(t):
    for api_id, rows in c.group_by_api(t.records).items():
        api = t.apis.get(api_id)
        origin = f"{api.connector_name}/{api.api_name}/{api.topic}" if api else "//"
        for row_number, row in enumerate(rows, 1):
            yield row.record_id, api_id, "api", origin, row_number, ANY, ANY, ANY


@model
def transform_stats(t):
    def is_incomplete(row):
        required = [m for m in t.mappings if m.is_required and m.entity == row.entity]
        return isinstance(row.json, dict) and not all(
            text(c.get_by_path(row.json, m.source_path)) for m in required
        )

    records_by_api = c.group_by_api(t.records)
    for api_id in t.apis:
        rows = records_by_api[api_id]
        error_counts = sum(not isinstance(row.json, dict) for row in rows), sum(
            map(is_incomplete, rows)
        )
        success_pct = (
            100 * (len(rows) - sum(error_counts)) / len(rows) if rows else 100.0
        )
        yield api_id, len(rows), *error_counts, sum(error_counts), success_pct


@model
def validate_values(t):
    patterns = {"email": "[a-z0-9.]+@[a-z0-9.]+", "tax_id": "TX-[0-9]{7}"}
    for row in t.objects("employee"):
        for name in ("name", "email", "tax_id", "notes", "salary"):
            value, amount = text(get_member(row.json, name)), c.loose_number(
                get_member(row.json, name)
            )
            failed = {"REQUIRED": name in ("name", "email", "tax_id") and not value}
            if value is not None:
                failed["PATTERN"] = name in patterns and not matches(
                    patterns[name], value
                )
                failed["LENGTH"] = name == "notes" and not 2 <= len(value) <= 200
                failed["RANGE"] = (
                    name == "salary" and not 30_000 <= (amount or 0) <= 140_000
                )
            yield from (
                (row.record_id, name, rule, value) for rule in failed if failed[rule]
            )


@model
def schema_enforce(t):
    for row in t.records:
        violations = schema_violations(t, row.entity, row.json)
        yield (
            row.record_id,
            row.api_id,
            violations,
            not (violations and row.api and row.api.schema_enforce == "STRICT"),
        )


@model
def schema_drift(t):
    def get_schema_signature(row):
        return ",".join(f"{name}:{c.kind(row.json[name])}" for name in sorted(row.json))

    for api_id, rows in c.group_by_api(t.objects()).items():
        schema_groups = sorted(
            c.group_by(rows, get_schema_signature).items(),
            key=lambda pair: (pair[1][0].emitted_at, pair[0]),
        )
        for version, (signature, group) in enumerate(schema_groups, 1):
            yield api_id, signature, version, len(group), group[0].emitted_at, group[
                -1
            ].emitted_at


@model
def schema_inference(t):
    def iter_path_types(node, path):
        children = (
            [("*", element) for element in node] if isinstance(node, list) else ()
        )
        if isinstance(node, dict):
            children = [
                (name.replace("~", "~0").replace("/", "~1"), value)
                for name, value in node.items()
            ]
        for token, value in children:
            yield f"{path}/{token}", c.kind(value)
            yield from iter_path_types(value, f"{path}/{token}")

    for topic, rows in c.group_by(
        (row for row in t.objects() if row.api), lambda row: row.api.topic
    ).items():
        fields = [
            (*field, row.record_id)
            for row in rows
            for field in iter_path_types(row.json, "")
        ]
        for path, occurrences in c.group_by(fields, lambda field: field[0]).items():
            record_count = len({record_id for _, _, record_id in occurrences})
            yield (
                topic,
                path,
                sorted({json_type for _, json_type, _ in occurrences}),
                len(occurrences),
                record_count,
                record_count == len(rows),
            )


def find_redeliveries(t):
    originals = {}
    for row in t.records:
        key = text(get_member(row.json, "id"))
        dedup_key = row.api_id, key, text(get_member(row.json, "updated_at"))
        original = originals.get(dedup_key)
        if (
            key is None
            or not original
            or row.emitted_at - original.emitted_at >= timedelta(hours=1)
        ):
            originals[dedup_key], original = row, None
        yield row, key, original and original.record_id


@model
def record_dedup(t):
    return [
        (row.record_id, row.api_id, duplicate_of)
        for row, _, duplicate_of in find_redeliveries(t)
    ]


@model
def stream_record_dedup(t):
    return [
        (r.record_id, r.api_id, key, r.emitted_at)
        for r, key, duplicate_of in find_redeliveries(t)
        if duplicate_of is None
    ]


@model
def stream_dead_letter_split(t):
    for row in t.records:
        if not row.api:
            yield row.record_id, "dead_letters", "unknown-dlq", "CONFIGURATION", c.cut(
                row.payload
            )
        elif row.payload is not None and row.json is MISSING:
            yield (
                row.record_id,
                "dead_letters",
                f"{row.api.connector_name}-dlq",
                "DATA_FORMAT",
                c.cut(row.payload),
            )
        else:
            yield row.record_id, "records", row.api.topic, None, row.payload


@model
def distinct_records_estimate(t):
    class ApproxCountMatcher(int):
        def __eq__(self, estimate):
            return abs(estimate - self) <= max(2, self * 0.05)

    rows_with_id = [
        row
        for row in t.objects()
        if row.api and text(get_member(row.json, "id")) is not None
    ]
    for topic, rows in c.group_by(rows_with_id, lambda row: row.api.topic).items():
        yield topic, len(rows), ApproxCountMatcher(
            len({(row.api_id, text(row.json["id"])) for row in rows})
        )


def group_parent_child_records(t):
    """Yield each child API, its records and a map from parent value to first parent record."""
    records_by_api = c.group_by_api(t.records)
    for api in (api for api in t.apis.values() if api.parent_api_id is not None):
        parents = reversed(records_by_api[api.parent_api_id])
        parent_by_value = {
            text(c.get_by_pointer(row.json, api.chaining_pointer)): row
            for row in parents
        }
        yield (
            api,
            records_by_api[api.api_id],
            {value: row for value, row in parent_by_value.items() if value is not None},
        )


@model
def chain_requests(t):
    for api, _, parent_by_value in group_parent_child_records(t):
        parent = t.apis.get(api.parent_api_id)
        url_parts = c.join_url(api.base_url, api.api_path).split("${parent_value}")
        url_parts = [
            part.replace("${parent_api_id}", parent.api_name) if parent else part
            for part in url_parts
        ]
        yield from (
            (api.api_id, value, api.parent_api_id, value.join(url_parts))
            for value in parent_by_value
        )


@model
def chain_pending(t):
    apis_with_records = {row.api_id for row in t.records}
    for api, rows, parent_by_value in group_parent_child_records(t):
        fetched = len(parent_by_value.keys() & {row.parent_value for row in rows})
        is_ready = api.parent_api_id in apis_with_records
        yield api.api_id, api.parent_api_id, is_ready, len(
            parent_by_value
        ), fetched, len(parent_by_value) - fetched


@model
def chain_orphans(t):
    for api, rows, parent_by_value in group_parent_child_records(t):
        for row in rows:
            checks = {
                "UNKNOWN_PARENT_API": api.parent_api_id not in t.apis,
                "NO_VALUE": row.parent_value is None,
                "UNKNOWN_VALUE": row.parent_value not in parent_by_value,
            }
            if reason := next((name for name in checks if checks[name]), None):
                yield row.record_id, api.api_id, api.parent_api_id, row.parent_value, reason


@model
def stream_chain_join(t):
    for api, rows, parent_by_value in group_parent_child_records(t):
        for row in rows:
            if parent := parent_by_value.get(row.parent_value):
                joined_at = max(row.emitted_at, parent.emitted_at)
                yield row.record_id, api.api_id, row.parent_value, parent.record_id, joined_at


@model
def chain_dependency_check(t):
    for api_id in t.apis:
        path, current = [], api_id
        while current in t.apis and current not in path:
            path.append(current)
            current = t.apis[current].parent_api_id
        error_status = "CYCLE" if current in path else "MISSING_PARENT"
        yield (
            (api_id, "OK", path[-1], len(path) - 1)
            if current is None
            else (api_id, error_status, None, None)
        )


@model
def encrypt_by_rules(t):
    for row in (row for row in t.records if row.api):
        for path, cipher in get_api_rules(row.api).items():
            if (plaintext := text(get_member(row.json, *path.split(".")))) is not None:
                is_supported = cipher in ("AES_GCM", "RANDOM", "DETERMINISTIC")
                yield (
                    row.record_id,
                    path,
                    cipher,
                    *(
                        expected_ciphertexts(plaintext, cipher)
                        if is_supported
                        else (None,) * 3
                    ),
                )


@model
def encrypted_join(t):
    lead_counts = Counter(
        instance_or_none(get_member(row.json, "email"), str)
        for row in t.objects("lead")
    )
    orders_by_email = c.group_by(
        t.objects("order"),
        lambda row: instance_or_none(get_member(row.json, "customer", "email"), str),
    )
    for email in filter(None, lead_counts.keys() & orders_by_email.keys()):
        yield (
            aes.encrypt_text(email),
            lead_counts[email],
            len(orders_by_email[email]),
            orders_by_email[email][-1].emitted_at,
        )


@model
def decrypt_values(t):
    for row in t.sealed:
        plaintext = aes.decrypt_text(row.ciphertext)
        outcome = (
            "NO_VALUE"
            if row.ciphertext is None
            else "UNREADABLE" if plaintext is None else "DECRYPTED"
        )
        yield row.value_id, row.api_id, row.field_path, outcome, plaintext


@model
def key_rotation(t):
    for row in t.sealed:
        if (plaintext := aes.decrypt_text(row.ciphertext)) is not None:
            yield row.value_id, row.cipher_type, *expected_ciphertexts(
                plaintext, row.cipher_type, aes.NEW_KEY
            )


@model
def value_list_filter(t):
    def extract_emails(entity, path):
        pairs = (
            (row, text(c.get_by_path(row.json, path))) for row in t.objects(entity)
        )
        return [(row, email) for row, email in pairs if email is not None]

    orders = extract_emails("order", "customer.email")
    leads = extract_emails("lead", "email")
    for name, candidates, lookup_rows, should_match in (
        ("known_buyer", orders, leads, True),
        ("fresh_lead", leads, orders, False),
    ):
        lookup_emails = {
            email for _, email in lookup_rows + extract_emails("employee", "email")
        }
        for row, email in candidates:
            if (email in lookup_emails) == should_match:
                yield name, row.record_id, row.api_id, email


def validation_outcomes(t):
    filters = {"order": "paid", "reading": "mild", "lead": "open_lead"}
    passed = {result[:2] for result in filter_records(t)}
    for row in t.records:
        required = [
            m.source_path
            for m in t.mappings
            if m.is_required and m.entity == row.entity
        ]
        if not isinstance(row.json, dict) or not all(
            text(c.get_by_path(row.json, p)) for p in required
        ):
            yield row, "rejected"
        elif (
            row.entity in filters and (filters[row.entity], row.record_id) not in passed
        ):
            yield row, "filtered_out"
        else:
            yield row, "written"


@model
def stream_transform(t):
    for api_id, rows in c.group_by(
        validation_outcomes(t), lambda pair: pair[0].api_id
    ).items():
        counts = Counter(outcome for _, outcome in rows)
        yield (
            api_id,
            len(rows),
            sum(len((row.payload or "").encode()) for row, _ in rows),
            *(counts[outcome] for outcome in ("rejected", "filtered_out", "written")),
            100 * (len(rows) - counts["rejected"]) / len(rows),
        )


def infer_nested_schema(records):
    types_by_path = defaultdict(set)
    objects_by_path = defaultdict(list)

    def visit(node, path):
        numeric_type = "double" if strict_integer(node) is None else "long"
        types_by_path[path].add(c.kind(node).replace("number", numeric_type))
        children = (
            [("*", element) for element in node] if isinstance(node, list) else []
        )
        if isinstance(node, dict):
            children = [
                (name.replace("~", "~0").replace("/", "~1"), child)
                for name, child in node.items()
            ]
            objects_by_path[path].append(dict(children))
        for token, value in children:
            visit(value, f"{path}/{token}")

    for record in records:
        visit(record, "")
    for path, field_types in types_by_path.items():
        parent, _, token = path.rpartition("/")
        if (
            path
            and token != "*"
            and any(token not in members for members in objects_by_path[parent])
        ):
            field_types.add("null")
    return dict(types_by_path)


@model
def schema_evolution(t):
    def get_topic_hour(row):
        return row.api.topic, row.emitted_at.replace(minute=0, second=0, microsecond=0)

    groups = c.group_by((row for row in t.objects() if row.api), get_topic_hour)
    schemas = [
        (*key, infer_nested_schema(row.json for row in groups[key]))
        for key in sorted(groups)
    ]
    for (prev_topic, _, old_schema), (topic, hour, new_schema) in pairwise(schemas):
        for path in (old_schema | new_schema) if topic == prev_topic else ():
            old_types = old_schema.get(path, set())
            new_types = new_schema.get(path, set())
            if not old_types:
                parent_was_object = "object" in old_schema.get(
                    path.rpartition("/")[0], ()
                )
                is_required = not path.endswith("/*") and "null" not in new_types
                change = "ADDITION"
                is_breaking = is_required and parent_was_object
            elif not new_types:
                change, is_breaking = "REMOVAL", False
            else:
                removed_types = (
                    old_types
                    - new_types
                    - ({"long"} if "double" in new_types else set())
                )
                change = "MODIFICATION"
                is_breaking = bool(removed_types)
            if old_types != new_types:
                yield topic, hour, path, change, sorted(old_types), sorted(
                    new_types
                ), is_breaking


def encode_scalar(value, data_type, encode_int):
    if data_type == "long" and strict_integer(value) is not None:
        return encode_int(strict_integer(value))
    if data_type == "double" and c.number(value) is not None:
        return struct.pack("<d", c.number(value))
    if data_type == "string" and isinstance(value, str):
        return encode_int(len(value.encode())) + value.encode()
    return (
        bytes([value]) if data_type == "boolean" and isinstance(value, bool) else None
    )


def encode_avro(value, schema):
    if isinstance(schema, str):
        return encode_scalar(value, schema, zigzag)
    if not isinstance(value, type(schema)):
        return None
    if isinstance(schema, list):
        items = [
            encoded
            for item in value
            if (encoded := encode_avro(item, schema[0])) is not None
        ]
        return (zigzag(len(items)) if items else b"") + b"".join(items) + b"\0"
    fields = (
        encode_avro(get_member(value, name), data_type)
        for name, data_type in schema.items()
    )
    return b"".join(b"\0" if field is None else b"\2" + field for field in fields)


def encode_protobuf(value, schema):
    message = b""
    for field_number, (name, data_type) in enumerate(schema.items(), 1):
        items = [get_member(value, name)]
        if isinstance(data_type, list):
            items = instance_or_none(items[0], list) or []
            data_type = data_type[0]
        for item in items:
            if isinstance(data_type, dict) and isinstance(item, dict):
                body = encode_protobuf(item, data_type)
                message += varint(8 * field_number + 2) + varint(len(body)) + body
            elif body := encode_scalar(item, data_type, lambda n: varint(n % 2**64)):
                message += (
                    varint(
                        8 * field_number + {"double": 1, "string": 2}.get(data_type, 0)
                    )
                    + body
                )
    return message


@model
def nested_binary_sink(t):
    address_schema = {"street": "string", "city": "string"}
    order_schema = {
        "id": "long",
        "status": "string",
        "total_price": "double",
        "gift": "boolean",
        "customer": {
            "id": "long",
            "name": "string",
            "email": "string",
            "address": address_schema,
        },
        "lines": [{"sku": "string", "quantity": "double", "price": "double"}],
    }
    for row in (row for row in t.objects("order") if row.api):
        yield row.record_id, row.api.topic, encode_avro(
            row.json, order_schema
        ), encode_protobuf(row.json, order_schema)

"""Generate edge-case test tables for a small set of API connectors.

All data is synthetic, including credentials, card numbers and malformed payloads. Values are
drawn from small pools so that ties, duplicates, cycles and boundary values occur frequently.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.models import aes

START_TIME = datetime(2025, 5, 13, 22, 30, tzinfo=UTC)
NUM_APIS = 30
ENTITIES = ("order", "reading", "lead", "company", "employee", "account", None)

# JSON literals that can replace the typical value of any field.
EDGE_CASE_VALUES = (
    "null",
    "true",
    "false",
    "0",
    "7",
    "-3",
    "1.50",
    "1.5",
    "15e-1",
    "1e3",
    "1000",
    "12345678.90",
    *(
        "2147483648",
        "9223372036854775807",
        "-9223372036854775808",
        "18446744073709551616",
    ),
    *("1234567890" * 4 + "123", "1234567890" * 4 + "124", "9007199254740993"),
    '""',
    '" "',
    '"7"',
    '"+7"',
    '" 7"',
    '"12.5"',
    '"1e3"',
    '"TRUE"',
    '"False"',
    '"n/a"',
    '"7\\n"',
    '"${value}${offset}"',
    '"Stra\\u00dfe \\ud83d\\udce6"',
    '"[1]"',
    '"a\\\\uD83D \\"q\\""',
    '"' + "é" * 210 + '"',
    "[]",
    "{}",
    '[ 1.0, "📦", null ]',
    '{"z": 1.10, "a": ["\\u00e9\\\\"]}',
    '{"0": {"sku": "K"}, "1": 5}',
)
TYPICAL_VALUES = {
    "id": ("1", "2", "3", '"co-1"', '"co-2"', '"CO-1"'),
    "updated_at": (
        '"2025-05-13T22:00:00Z"',
        '"2025-05-13T22:00:00Z"',
        '"2025-05-14t01:00:00.123456789+02:00"',
        *('"2025-02-30T00:00:00Z"', '"2025-05-13 22:00:00Z"', '"2025-05-13T22:00:00"'),
    ),
    "status": (
        '"paid"',
        '"paid"',
        '"active"',
        '"active"',
        '"New"',
        '"Qualified"',
        '"void"',
        '"Paid "',
    ),
    "total_price": ("600.25", "100", '"750"'),
    "currency": ('"EUR"', '"usd"', '"USD"'),
    "gift": ("true", "false"),
    "customer": (
        '{"name": "ÄRGER İ", "id": 4, "email": "a@b.example",'
        ' "address": {"street": "S", "city": "C"}}',
    ),
    "payment": (
        '{"card_number": "0000-0000", "card_type": "x"}',
        '{"card_number": null}',
    ),
    "lines": (
        '[{"sku": "K", "quantity": 3, "price": 1.50}, {"quantity": "2"}, null, 5]',
        '{"quantity": 4}',
    ),
    "sensor_id": ('"s-001"',),
    "temperature": ("-50", "80", "80.01", "-20", "22.50", '"60"'),
    "humidity": ("0", "100", '"10"', "55"),
    "meta": (
        '{"wind m/s": 2.5, "fw.rev": "r", "~drift": null, "samples": [1, 2.0, 3.50]}',
        '{"samples": {"1": 8}}',
    ),
    "email": ('"a@b.example"', '"A@b.example"', '"a@b.example\\n"'),
    "first_name": ('"Al"', '"Bartholomew"'),
    "name": ('"Acme"',),
    "phone": ('"+000 1"',),
    "score": ("70", "0", "69.9"),
    "tags": ('["x", 3, ""]',),
    "notes": ('"spam"', '"x"'),
    "tax_id": ('"TX-1234567"', '"TX-12345678"'),
    "salary": ("30000", "140000.5", '"50000"'),
    "revenue": ("10.10", '"5"'),
    "fax": ('"1"',),
}
NON_OBJECTS = (
    "null",
    '"text"',
    "17",
    "2.50",
    "true",
    "[1, [2]]",
    "{}",
    '{"id": 1, "id": 2}',
)
MALFORMED_BODIES = (
    None,
    "",
    " \n",
    "<html>",
    '{"id": 1',
    '{"id": 1} x',
    "1, 2",
    "1] [2",
    "{'id': 1}",
    "NaN",
    "[" + "é" * 11_000,
)

HEADERS = {
    "Cache-Control": (
        "max-age=60",
        "Max-Age=0",
        "max-age=x, max-age=900 ",
        "s-maxage=5",
        "No-Store",
        "max-age=-1",
        None,
    ),
    "ETag": ('"a"', 'W/"a"', '"b"', None),
    "If-None-Match": ('"a"', '"b"', None),
    "Last-Modified": (
        "Tue, 13 May 2025 18:00:00 GMT",
        "Wed, 14 May 2025 09:00:00 GMT",
        "0",
    ),
    "If-Modified-Since": (
        "Tue, 13 May 2025 18:00:00 GMT",
        "Tue, 33 May 2025 18:00:00 GMT",
    ),
    "X-Api-Key": ("12345678", "123456789", "📦" * 30, None),
    "Link": (
        '<https://h.example/p?f=a,b&n=1>; rel="next"',
        "<https://h.example/p>; rel=first, <https://h.example/p?f=a,b&n=2> ; rel = 'next'",
        "<https://h.example/p?f=a,b&n=3>;rel=next",
        "<https://h.example/p?f=a,b&n=0>;rel=next",
        '<https://h.example/p>; rel="nextish"',
    ),
    None: ("nameless",),
}
LINKS = (
    "https://h.example/o?$skiptoken=a%2Bb#f",
    "https://h.example/o?$skiptoken=1",
    " /o?$skiptoken=2 ",
    "?$skiptoken=3",
    "/o?$skiptoken=&$deltatoken=d+e&x=1",
    "/o?mark=%zz&since=%2525",
    "junk",
    " ",
    "",
    None,
    5,
)
QUERIES = (
    "",
    "",
    "?",
    "?a=1&b=2",
    "?b=2&a=1",
    "?b=%32&a=0&a=1#top",
    "?q=a+b",
    "?q=a%20b&flag",
    "?q=50%",
    *("?q=%C3%A9&=x", "#x?a=1", "?q=a=b&q=%+1"),
)
ERRORS = (
    ("ConnectException", None),
    ("SSLHandshakeException", "x"),
    ("OpenSSLError", None),
    (None, "Read TIMEOUT"),
    ("IOException", "Connection closed"),
    ("IllegalStateException", "bad"),
    ("UnknownHostException", None),
    ("RuntimeException", "cannot parse"),
    ("CertificateException", None),
    ("X", "401 Invalid"),
    (None, None),
)
SETTING_VALUES = (
    None,
    "",
    " ",
    "true",
    "false",
    "TRUE",
    "0",
    "1",
    "2",
    "+2",
    "15",
    "16",
    "17",
    "-1",
    "999",
    " 5",
    "5\n",
    "10001",
    "86400001",
    "9223372036854775808",
    "oauth2",
    "none",
    "cursor",
    "STRICT",
    "TOKEN_BUCKET",
    "https://h.example/",
    "https://h.example.",
    "/a~",
    "/a~2",
    "a/b",
    "${env:X}",
    "${ENV:X}",
    "made-up-secret-" * 3,
)


def write_edge_case_tables(output_dir, sample_dir, seed=0):
    """Write all tables to `output_dir`, reusing the sample schemas, setting keys and base rules."""
    generator = _DataGenerator(random.Random(seed))

    def read_sample(name):
        return pq.read_table(f"{sample_dir}/{name}.parquet")

    keys = sorted(set(read_sample("connector_settings")["setting_key"].to_pylist()))
    tables = {
        "api_configs": list(generator.apis.values()),
        "api_responses": generator.with_copies(generator.response, 900),
        "request_log": generator.with_copies(generator.request, 2500),
        "api_records": generator.with_copies(generator.record, 1200),
        "sealed_values": generator.with_copies(generator.sealed_value, 60),
        "offset_commits": [generator.commit(commit_id) for commit_id in range(60)],
        "connector_settings": generator.settings(keys),
        "extra_settings": generator.extra_settings(
            read_sample("extra_settings").to_pylist()
        ),
        "api_options": [
            generator.options(api_id) for api_id in range(-1, NUM_APIS - 2)
        ],
        "field_mappings": read_sample("field_mappings").to_pylist()
        + _edge_case_mappings(),
        "filter_rules": read_sample("filter_rules").to_pylist() + _edge_case_filters(),
        "record_schemas": read_sample("record_schemas").to_pylist(),
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, read_sample(name).schema),
            f"{output_dir}/{name}.parquet",
        )


class _DataGenerator:
    def __init__(self, rng):
        self.chance = rng
        self.apis = {api_id: self.api(api_id) for api_id in range(1, NUM_APIS + 1)}

    def pick(self, *values):
        return self.chance.choice(values)

    def mostly(self, typical_values, edge_cases):
        return self.chance.choice(
            typical_values if self.chance.random() < 0.75 else edge_cases
        )

    def api_id(self):
        """Pick an API ID, skewing a third of rows to API 1.

        The last API is never picked, and two of the possible IDs have no config.
        """
        return self.pick(
            1, self.chance.randrange(NUM_APIS), self.chance.randrange(-1, NUM_APIS)
        )

    def moment(self):
        """Pick a timestamp on or near a 15-minute/30-second grid to hit exact boundaries."""
        grid_offset = timedelta(
            minutes=15 * self.chance.randrange(12),
            seconds=30 * self.chance.randrange(7),
        )
        return (
            START_TIME
            + grid_offset
            + timedelta(microseconds=self.pick(0, 0, 1, 333_334, 999_999, 2_500_000))
        )

    def with_copies(self, make_row, count):
        rows = [make_row(row_id) for row_id in range(count)]
        rows += self.chance.choices(rows, k=count // 10)
        return self.chance.sample(rows, len(rows))

    def api(self, api_id):
        pick = self.pick
        strategies = (
            ("ODATA_PAGINATION", None),
            ("CHAINING", "CURSOR"),
            ("CURSOR_PAGINATION", "CURSOR"),
            ("SIMPLE_INCREMENTING", "OFFSET_LIMIT"),
            ("SNAPSHOT_PAGINATION", "PAGE_SIZE"),
            ("CHAINING", "LINK_HEADER"),
        )
        offset_mode, pagination_type = strategies[api_id % len(strategies)]
        encryption_rules = (
            None,
            "",
            "id:DETERMINISTIC, phone : aes_gcm ,,notes,revenue:DETERMINISTIC,lines.0.sku:RANDOM",
            "customer:DETERMINISTIC,customer.email:AES_GCM,api1.notes:SCRAMBLE,"
            "api2.notes:RANDOM,tags:A:B",
            "customer.address.city:RANDOM,payment.card_number:AES_GCM,"
            "api1.payment.card_number:DETERMINISTIC",
        )
        return dict(
            api_id=api_id,
            connector_id=api_id // 5,
            connector_name=f"fleet {api_id // 5}",
            api_name=f"api{api_id % 3}",
            task_no=api_id % 2,
            entity=ENTITIES[api_id % len(ENTITIES)],
            topic=pick("shop.orders", "007", "a/b=c %41", "ünï"),
            base_url=pick(
                "https://h.example", "https://h.example/", "https://h.example//"
            ),
            api_path=pick(
                "/o",
                "o/${offset}",
                "/o?p=${parent_value}&v=${parent_api_id}&z=${zone}",
                "",
            ),
            http_method=("GET", "POST", "POST", "post")[api_id % 4],
            request_params=pick(
                None, "", "after=${offset}&x=${b}${a}", " c = ${offset} &flag&=&d=e=f"
            ),
            offset_mode=offset_mode,
            initial_offset=pick(
                None,
                "",
                "2",
                "+02",
                "co-1",
                "/o?$top=5",
                "9223372036854775807",
                "${a}&b=1",
            ),
            data_pointer=pick("/data", "/data", "data", None, "", "/wrap/0/a~1b"),
            offset_pointer=pick("/id", "id", "/updated_at", "/lines/0", None, ""),
            pagination_type=pagination_type,
            page_size=pick(2, 2, 2, 2, 3, 0),
            max_pages=pick(100, 100, 100, 3, 2, 0),
            next_page_pointer=pick("/next", "/next", "next", "/cursor", None),
            token_mode=pick("FULL_URL", "TOKEN_ONLY"),
            next_link_field="@odata.nextLink",
            delta_link_field=pick("@odata.deltaLink", 'it\'s "delta"'),
            skip_token_param=pick("$skiptoken", "$skiptoken", "mark"),
            delta_token_param=pick("$deltatoken", "since"),
            parent_api_id=pick(
                None, None, None, 1, 1, api_id - 1, api_id - 1, api_id + 1, api_id, -1
            ),
            chaining_pointer=pick("/id", "/id", "id", "/customer/id", None, ""),
            encryption_rules=encryption_rules[api_id % len(encryption_rules)],
            schema_enforce=pick("STRICT", "NONE"),
            on_error=pick("FAIL", "IGNORE", "IGNORE"),
            max_retries=pick(0, 2, 100),
            retry_backoff_ms=pick(0, 100, 45_000),
            retry_policy=pick("CONSTANT_VALUE", "EXPONENTIAL_WITH_JITTER"),
            retry_on_status=pick(None, " ", "404, 500-", "300-304,5xx,-9", "nothing"),
            rate_per_second=pick(None, 0, 1, 1, 3) if api_id > 1 else 3,
            burst_size=pick(None, -1, 1, 2, 8) if api_id > 1 else 4,
            rate_window_ms=pick(None, 500, 1000, 2500, 30_000) if api_id > 1 else 1000,
        )

    def item(self):
        if self.chance.random() < 0.08:
            return self.pick(*NON_OBJECTS)
        fields = [
            f"{json.dumps(name)}: {self.mostly(typical_values, EDGE_CASE_VALUES)}"
            for name, typical_values in TYPICAL_VALUES.items()
            if self.chance.random() < 0.85
        ]
        fields = fields[: self.pick(1, 2, 99, 99, 99, 99)] + ['"@removed": null'] * (
            self.chance.random() < 0.1
        )
        return (
            "{"
            + self.pick(",", ",\n  ").join(self.chance.sample(fields, len(fields)))
            + "}"
        )

    def body(self, api_config):
        pick = self.pick
        items = [self.item() for _ in range(pick(0, 1, 2, 2, 3))]
        data = pick(*[f"[{','.join(items)}]"] * 6, self.item(), "null")
        pagination_metadata = {
            "next": pick("a", "b", "c d", "e", 7, "", " ", None, {}, [], ["a"]),
            "cursor": pick("a", "b", True, None),
            "hasMore": pick(True, True, True, False, "false"),
            pick("total", "total_count"): pick(9, 4.5, 0, -1, "9", 1e30),
            "@odata.nextLink": pick(*LINKS),
            api_config["delta_link_field"]: pick(*LINKS),
        }
        fields = [
            f"{json.dumps(k)}:{json.dumps(v)}"
            for k, v in pagination_metadata.items()
            if self.chance.random() < 0.8
        ]
        envelope = (
            "{"
            + ",".join([f'"data":{data}', f'"wrap":[{{"a/b":{data}}}]', *fields])
            + "}"
        )
        return pick(*[envelope] * 10, f" {data} ", pick(*MALFORMED_BODIES))

    def headers(self):
        names = self.chance.choices(list(HEADERS), k=9)
        entries = [
            dict(name=n and self.pick(n, n.lower()), value=self.pick(*HEADERS[n]))
            for n in names
        ]
        return self.pick(*[entries] * 8, [], None, [None, *entries])

    def answer(self):
        status = self.pick(*[200] * 14, 299, 304, 401, 404, 429, 500, 503, None)
        error_class, message = self.pick(*ERRORS) if status != 200 else (None, None)
        duration = self.pick(None, 0, 120, 2000, 5000, 5001, 18_000)
        return dict(
            status_code=status,
            error_class=error_class,
            error_message=message,
            duration_ms=duration,
        )

    def response(self, response_id):
        pick = self.pick
        api_id = self.pick(self.api_id(), self.chance.randrange(NUM_APIS))
        api_config = self.apis.get(api_id, self.apis[1])
        urls = {
            "CURSOR": "p"
            + pick(
                "",
                "?cursor=a",
                "?cursor=b",
                "?cursor=c+d",
                "?cursor=7",
                "?cursor=",
                "?cursor=%",
            ),
            "OFFSET_LIMIT": f"p?z=~*%20&bad=%&offset={pick(0, 0, 2, 3, 4, -2, 'x')}#f",
            "PAGE_SIZE": f"p?page=9&page={pick(1, 1, 2, 3, 0)}&size=1",
            "LINK_HEADER": f"p?f=a,b&n={pick(0, 1, 2, 3)}",
            None: "o" + pick("", "?$skiptoken=1", "?$skiptoken=2", "?$skiptoken=3"),
        }
        return self.answer() | dict(
            response_id=response_id,
            api_id=api_id,
            run_id=pick(1, 2, 3),
            requested_at=self.moment(),
            http_method=pick("GET", "get", "POST"),
            request_url="https://h.example/" + urls[api_config["pagination_type"]],
            parent_value=self.parent_value(),
            request_headers=self.headers(),
            response_headers=self.headers(),
            body=self.body(api_config) if response_id else json.dumps("x" * 2**20),
            retry_count=pick(None, 0, 2),
            landed_at=self.moment(),
        )

    def parent_value(self):
        return self.pick(
            "1",
            "4",
            "co-1",
            "co-1 ",
            "1.50",
            '{"z":1.10,"a":["é\\\\"]}',
            "",
            "none",
            None,
        )

    def request(self, request_id):
        pick, ts = self.pick, self.moment()
        base_url = pick(
            "https://h.example/p",
            "https://h.example/p",
            "HTTP://u@H.example:81",
            "ftp://h/p",
            "junk",
        )
        return self.answer() | dict(
            request_id=request_id,
            api_id=self.api_id(),
            call_id=self.chance.randrange(40),
            attempt=pick(0, 0, 0, 1, 2, 70, -1),
            ts=ts,
            http_method=pick("GET", "get", "post", None),
            request_url=base_url + pick(*QUERIES),
            response_bytes=pick(None, 0, 512),
            record_count=pick(None, 0, 0, 0, 1, 25),
            logged_at=ts
            + timedelta(minutes=pick(0, 0, 10, 180), microseconds=pick(0, 1)),
        )

    def record(self, record_id):
        return dict(
            record_id=record_id,
            api_id=self.api_id(),
            entity=self.pick(*ENTITIES),
            parent_value=self.parent_value(),
            payload=(
                self.item()
                if self.chance.random() < 0.93
                else self.pick(*MALFORMED_BODIES)
            ),
            emitted_at=self.moment(),
        )

    def commit(self, commit_id):
        offset = self.pick(
            None,
            "",
            " \t",
            "1",
            "10",
            "co-1",
            "/o?$skiptoken=1",
            "2025-05-13T22:00:00Z",
        )
        return dict(
            commit_id=commit_id,
            api_id=self.api_id(),
            offset_value=offset,
            committed_at=self.moment(),
        )

    def sealed_value(self, value_id):
        ciphertext = aes.encrypt_text(
            self.pick("", "x", "Straße 📦", "long " * 40), iv=self.chance.randbytes(12)
        )
        invalid_values = (
            None,
            "",
            ciphertext[:-4],
            ciphertext[:20],
            "AAAA" + ciphertext[4:],
            "left in clear",
            aes.encrypt_text("x", aes.NEW_KEY),
        )
        return dict(
            value_id=value_id,
            api_id=self.api_id(),
            field_path="email",
            cipher_type=self.pick("DETERMINISTIC", "AES_GCM", "RANDOM", "other"),
            ciphertext=self.pick(
                ciphertext, self.pick(*invalid_values, ciphertext.rstrip("="))
            ),
            sealed_at=START_TIME,
        )

    def options(self, api_id):
        pick = self.pick
        param_names = (None, None, " ", "from", "limit", "size")
        return dict(
            api_id=api_id,
            request_interval_ms=pick(None, 0, 5000, 90_000),
            next_link_interval_ms=pick(None, -1, 2000),
            delta_link_interval_ms=pick(None, 600_000),
            header_template=pick(
                None,
                " ACCEPT : a:b |X-At:${offset}.*x-at: ${parent_value}|none||: x|Empty:",
                "User-Agent: own\\EOf:${parent_api_id} ${zone}",
            ),
            header_separator=pick(None, "", ".*", "\\E"),
            body_template=pick(
                None, '{"after": "${offset}", "of": "${parent_value}${x}"}'
            ),
            **{
                f"{name}_param": pick(*param_names)
                for name in ("offset", "limit", "page", "size", "cursor")
            },
            adaptive_polling=pick(None, True, False),
            output_format=pick(
                "AVRO", "PROTOBUF", pick("AVRO", "JSON_SR", "avro", None)
            ),
            breaker_threshold=pick(None, 0, 1, 2, 101) if api_id != 1 else 3,
            breaker_recovery_ms=pick(None, 4999, 5000, 60_000, 300_000),
        )

    def extra_settings(self, sample_rows):
        typical_values = {}
        for row in sample_rows:
            typical_values.setdefault(row["setting_key"], []).append(
                row["setting_value"]
            )
        typical_values["api.chaining.parent.child.relationship"] = (
            *(
                " api2 : api1,junk",
                "api1:api1",
                "api1:api2,api2:api1",
                "api2:api9,api2:api1",
            ),
            "api2:api1:x",
        )
        typical_values["apis.num"] = ("3",)
        return [
            dict(
                connector_id=connector_id,
                revision=revision,
                setting_key=key,
                setting_value=self.pick(
                    *values if revision % 2 else (*values, *SETTING_VALUES)
                ),
            )
            for connector_id in (1, 2)
            for revision in (1, 2, *range(4, 40, 3))
            for key, values in typical_values.items()
            if self.chance.random() < 0.7
        ]

    def settings(self, keys):
        typical_values = {
            "apis.num": "2",
            "http.auth.type": "oauth2",
            "pagination.type": "cursor",
        }
        return [
            dict(
                connector_id=connector_id,
                revision=revision,
                setting_key=key,
                setting_value=(
                    self.pick(
                        typical_values.get(key, "true"), self.pick(*SETTING_VALUES)
                    )
                    if revision != 7
                    else None
                ),
            )
            for connector_id in range(4)
            for revision in (1, *range(4, 60 if connector_id == 1 else 12, 3))
            for key in keys
            if self.chance.random() < 0.9
        ]


def _edge_case_mappings():
    defaults = dict(entity="order", is_required=False, min_length=0, max_length=0)
    edge_cases = [
        dict(
            source_path="customer",
            target_type=None,
            value_template="<${value}|${other}>",
        ),
        dict(
            source_path="currency",
            target_type="string",
            match_pattern="[broken",
            default_value="?",
        ),
        dict(
            source_path="lines.0.sku",
            target_type="string",
            min_length=-1,
            max_length=-1,
        ),
        dict(source_path="id", target_type="int"),
        dict(source_path="updated_at", target_type="unheard of"),
    ]
    return [
        defaults | rule | dict(mapping_id=100 + i, target_path=f"odd.f{i}")
        for i, rule in enumerate(edge_cases)
    ]


def _edge_case_filters():
    edge_cases = [
        ("REGEX_MATCH", ["(broken"]),
        ("REGEX_MATCH", None),
        ("EQUALS", ["1.50"]),
        ("NOT_EQUALS", [None, "1"]),
        ("NOT_IN", []),
        ("NOT_IN", [None, "1"]),
        ("BETWEEN", ["1"]),
        ("LESS_THAN", ["1e9"]),
        ("RESEMBLES", ["1"]),
        ("GREATER_THAN", ["9007199254740992"]),
        ("BETWEEN", ["-9223372036854775807.5", "1234567890" * 4 + "123"]),
    ]
    return [
        dict(
            rule_id=100 + i,
            filter_name=f"odd {i}",
            entity="order",
            field_path="id",
            and_next=True,
        )
        | dict(filter_op=operator, operands=operands)
        for i, (operator, operands) in enumerate(edge_cases)
    ]

"""Generate small test tables with a high density of edge cases.

All values, addresses, logged calls and malformed lines here are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from urllib.parse import quote, quote_plus

HOT_BUCKET = 7
BUCKET_IDS = [0, 1, 2, 3, -4, 2**63 - 1, -(2**63), *[HOT_BUCKET] * 4]
BASE_TIME = datetime(2025, 3, 6, 12, tzinfo=UTC)

EDGE_CASE_VALUES = [
    *[
        "",
        " ",
        "a",
        "a",
        "A",
        "a ",
        " a",
        "a\t",
        "a\xa0",
        "b",
        "B ",
        "c",
        "d",
        "e",
        "a b",
        "a+b",
    ],
    *[
        "a,b",
        "a\nb",
        "x\r",
        'say "hi"',
        "back\\slash",
        "\x00",
        "\x1f\x7f",
        "100%",
        "%41",
        "\ufffd",
    ],
    *[
        "é",
        "É",
        "e\u0301",
        "ΟΔΟΣ",
        "οδος",
        "İ",
        "\uffee",
        "🎲",
        "\u2028",
        "long" * 9_000,
    ],
]
EDGE_CASE_LINES = [
    "100%",
    "%zz",
    "%+1",
    "%-0",
    "%4",
    "%\u0661\u0662",
    "%ff",
    "%e2%82",
    "a+b",
    "a%20b",
]
EDGE_CASE_IDS = [
    None,
    "",
    " 7",
    "7\n",
    "7.0",
    "1e3",
    "+-7",
    "\u0667",
    str(2**63),
    "+7",
    "007",
    "-0",
]
DEV_FLAGS = ["1", "1", "1", "0", "true", "11", "false", "", None]
ACTION_NAMES = [
    *["bucket-add", "bucket-delete"] * 8,
    *[
        "bucket-replace",
        "Bucket-Replace",
        "BUCKET-ADD",
        "bucket-add ",
        "bucket-merge",
        None,
    ],
]

_JSON_PREFIX = '"seq":1,"ts":"2025-03-10T10:00:00Z"'
SPOOLED_LINES = [
    *[
        None,
        "",
        "  ",
        "null",
        "7",
        "{}",
        "-- rotated --",
        "{" + _JSON_PREFIX,
        "[{" + _JSON_PREFIX + "}]",
    ],
    *[
        "{" + _JSON_PREFIX + "}" + suffix
        for suffix in ("", " \t", " x", "}", ",", ",{}", "{}", "] x", ",{}]")
    ],
    *[
        '{"seq":' + seq + ',"ts":"2025-03-10T10:00:00Z"}'
        for seq in (
            '"2"',
            "2.0",
            "2e0",
            "02",
            "null",
            "true",
            "[2]",
            "-2",
            str(2**63),
            str(2**63 - 1),
        )
    ],
    *[
        '{"seq":3,"ts":' + json.dumps(ts) + "}"
        for ts in (
            *(
                "2025-03-10T10:00:00.123456789-03:30",
                "2024-02-29T23:59:59.5+02:00",
                1741600800,
            ),
            *(
                "2025-02-29T10:00:00Z",
                "2025-03-10T25:00:00Z",
                "2025-03-10T10:00:60Z",
                None,
            ),
            *(
                "2025-03-10T10:00:00",
                "2025-03-10 10:00:00Z",
                "2025-03-10T10:00:00Z\n",
                "soon",
            ),
        )
    ],
    *[
        "{" + _JSON_PREFIX + "," + fields + "}"
        for fields in (
            *(
                '"params":null',
                '"params":{}',
                '"params":[]',
                '"params":""',
                '"params":"{}"',
            ),
            '"params":{"bucket_id":7,"isdev":true,"more":{"deep":[1,2]}}',
            '"params":{"bucket_id":"1","isdev":"1","bucket_id":"2","isdev":null}',
            *(
                '"params":[1],"params":{"isdev":"1"}',
                '"params":{"isdev":"1"},"params":3',
            ),
            *(
                '"seq":"x","seq":4',
                '"seq":"1"',
                '"action":"a","action":" B "',
                '"Seq":9',
            ),
            '"action":{"name":[1.5,null]},"payload":12',
            r'"payload":"A%20\r\n\u00e9\ud83c\udfb2"',
            *(
                '"extra":NaN',
                "'extra':1",
                '"extra":"raw\ttab"',
                r'"extra":"\q"',
                '"extra":1,',
            ),
        )
    ],
]


def tables(seed=0, size=400):
    """Generate all input tables as lists of dicts, with about `size` rows per log table."""
    generator = _EdgeCaseGenerator(seed)
    members = generator.members()
    seqs = [
        -(2**63),
        *sorted(generator.sample(range(-size, 9 * size), size)),
        2**63 - 1,
    ]
    return {
        "members": members,
        "member_copy": generator.with_repeats(
            members[::2] + [generator.loose_member() for _ in range(80)]
        ),
        "bucket_picks": [generator.loose_member() for _ in range(25)],
        "requests": generator.shuffled(generator.requests(seqs)),
        "call_log": generator.with_repeats(
            [generator.call(r) for r in generator.requests(range(size))]
        ),
        "request_lines": [
            {"line_id": -i, "file_name": "spool.jsonl", "raw_line": line}
            for i, line in enumerate(SPOOLED_LINES)
        ],
        "staged_values": generator.with_repeats(
            [generator.staged() for _ in range(size)]
        ),
        "lookups": generator.with_repeats(
            [generator.lookup(i) for i in range(2 * size)]
        ),
        "response_log": generator.with_repeats(
            [generator.response(i) for i in range(size)]
        ),
        "counter_flushes": generator.with_repeats(
            [generator.flush(i) for i in range(size)]
        ),
    }


class _EdgeCaseGenerator(random.Random):
    def rarely(self, edge_cases, default, probability=0.06):
        return self.choice(edge_cases) if self.random() < probability else default

    def shuffled(self, rows):
        return self.sample(rows, len(rows))

    def with_repeats(self, rows):
        return self.shuffled(rows + self.choices(rows, k=len(rows) // 5))

    def value(self):
        return self.choice(
            EDGE_CASE_VALUES if self.random() < 0.4 else EDGE_CASE_VALUES[:11]
        )

    def moment(self, day_offset=None):
        """Return a timestamp near noon or midnight, offset to hit the jobs' time boundaries."""
        return BASE_TIME + timedelta(
            days=self.randrange(-1, 2) if day_offset is None else day_offset,
            hours=self.choice([0, 0, 0, 12]),
            seconds=self.choice(
                [-4, 0, 0, 3, 6, 10, 13, 20, 120, 300, 1800, 2100, 3600, 3900]
            ),
            microseconds=self.choice([-1, 0, 0, 1]),
        )

    def members(self):
        values_by_bucket = {
            (env, bucket_id): {self.value() for _ in range(self.randrange(12))}
            for env in ("prod", "dev")
            for bucket_id in BUCKET_IDS[1:]
        }
        values_by_bucket["prod", HOT_BUCKET] = {
            *EDGE_CASE_VALUES,
            *map(str, range(150)),
        }
        values_by_bucket["prod", 98] = values_by_bucket["prod", 99] = values_by_bucket[
            "dev", 99
        ] = {""}
        for bucket_id in range(100, 160):
            new_values = {
                f"site-{self.randrange(120)}.test"
                for _ in range(self.choice([0, 0, 1, 2, 5]))
            }
            copied_values = sorted(self.choice(list(values_by_bucket.values())))[
                : self.choice([0, 2, 9, 12])
            ]
            values_by_bucket[self.choice(["prod", "prod", "dev"]), bucket_id] = {
                *copied_values,
                *new_values,
            }
        return [
            {"env": env, "bucket_id": bucket_id, "bucket_value": value}
            for (env, bucket_id), values in values_by_bucket.items()
            for value in sorted(values)
        ]

    def loose_member(self):
        return {
            "env": self.rarely(
                [None, "PROD", "stage"], self.choice(["prod", "prod", "dev"])
            ),
            "bucket_id": self.rarely([None, 404], self.choice(BUCKET_IDS)),
            "bucket_value": self.rarely([None], self.value()),
        }

    def payload(self):
        def encode_line(value):
            fully_escaped = "".join(f"%{byte:02X}" for byte in value[:9].encode())
            encoded = self.choice(
                [value, quote(value), quote_plus(value), fully_escaped]
            )
            padding = self.rarely([" ", "\t", "\x00"], "", 0.2)
            return (
                self.rarely(EDGE_CASE_LINES, encoded)
                + padding
                + self.choice(["\n", "\r\n", "\r"])
            )

        text = "".join(encode_line(self.value()) for _ in range(self.randint(1, 5)))
        return self.rarely(
            [None, "", "", "\n", "\r\n\n", " \n"], self.choice([text, text[:-1]])
        )

    def requests(self, seqs):
        rows = []
        for index, seq in enumerate(seqs):
            params = {
                "bucket_id": self.rarely(
                    EDGE_CASE_IDS, str(self.choice(BUCKET_IDS)), 0.1
                )
            }
            params[self.choice(["isdev", "isDev"])] = self.choice(DEV_FLAGS)
            new_request = {
                "action": self.choice(ACTION_NAMES),
                "params": self.rarely([None, {}], params, 0.02),
                "payload": self.payload(),
            }
            request_or_retry = self.rarely(rows[-1:] or [new_request], new_request, 0.2)
            day_offset = 3 * index // len(seqs) - 1 - self.rarely([1, 2], 0, 0.15)
            rows.append({**request_or_retry, "seq": seq, "ts": self.moment(day_offset)})
        return rows

    def call(self, request):
        query_params = [
            f"{name}={quote(value or '')}"
            for name, value in (request["params"] or {}).items()
        ]
        edge_case_params = [
            "isdev",
            "isdev=%1",
            "bucket%5Fid=2",
            "bucket_id=+3",
            "a=b=c?d",
            "%=1",
            "",
            "=x",
        ]
        query = "&".join(
            self.shuffled([*query_params, self.rarely(edge_case_params, "note=1", 0.3)])
        )
        host = self.rarely(["https://lists.test", "http://lists.test:8080"], "", 0.3)
        action_segment = self.rarely(
            ["bucket%2Dadd", "a+b", "%zz"], quote(request["action"] or "")
        )
        uri = f"{host}/admin/actions/{action_segment}{self.rarely(['/', '/v2/x'], '')}?{query}"
        unroutable_uris = [
            None,
            "",
            "/health",
            f"/v2{uri}",
            uri.upper(),
            f"/login?next={uri}",
        ]
        return {
            "call_id": request["seq"],
            "ts": self.rarely([None], request["ts"]),
            "caller": self.choice([None, "unknown", "tool-a", "tool-a", "Tool-A", ""]),
            "http_method": "POST",
            "uri": self.rarely(unroutable_uris, uri),
            "body": request["payload"],
            "elapsed_ms": self.rarely([None, 90_000], self.randrange(50)),
        }

    def staged(self):
        upload = {"upload_id": self.randrange(6), "action": self.choice(ACTION_NAMES)}
        return {**upload, **self.loose_member()}

    def lookup(self, lookup_id):
        return {
            "lookup_id": lookup_id,
            "ts": self.rarely([None], self.moment()),
            **self.loose_member(),
        }

    def response(self, response_id):
        first_count = self.randrange(3)
        second_count = self.rarely([-1, 2**63, "1.0"], self.randrange(3))
        size_fields = (
            f'"oldValuesCount": {first_count},\n"newValuesCount" :{second_count}'
        )
        add_fields = f'"addedCount": {first_count},\n"totalCount": {second_count},\n"addedValues": ["{self.value()}]}}}}"]'
        fields = self.choice(
            [add_fields, f'{size_fields},\t"deletedCount": 0', size_fields]
        ) + self.choice(", ")
        success_body = f'{{"status":1,"data":{{\n"bucketId": {self.choice(BUCKET_IDS)},{fields}\n}}}}'
        error_id = self.choice(
            ["UNKNOWN_ACTION_TYPE", "BUCKET_SQL_BUCKET_ERROR", "OTHER", "lower"]
        )
        error_body = (
            f'{{"status":0,"errorId":"ACTION_{error_id}","errorMsg":"{self.value()}"}}'
        )
        body = self.choice([success_body, success_body, error_body])
        return {
            "response_id": response_id,
            "ts": self.moment(0),
            "node": self.choice("mn"),
            "env": self.choice([None, "prod", "prod", "dev"]),
            "action": self.choice(ACTION_NAMES),
            "body": self.rarely(
                [None, body[:-1], body + "x", f" {body}\n", body + "\f"], body, 0.2
            ),
        }

    def flush(self, flush_id):
        return {
            "flush_id": flush_id,
            "node": self.choice("mno"),
            "window_start": self.moment(0),
            "counter": self.choice(
                ["requests", "errors", "add_success", "Requests", "cache_hits"]
            ),
            "n": self.choice([None, -1, 0, 1, 1, 2]),
        }

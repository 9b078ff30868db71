"""Reference model of the service that applies requests sequentially to a dict of sets."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache
from urllib.parse import unquote, unquote_plus

ADD, DELETE, REPLACE = ACTIONS = ("bucket-add", "bucket-delete", "bucket-replace")
UNKNOWN_ACTION_ERROR = "ACTION_UNKNOWN_ACTION_TYPE"
INVALID_PARAMETERS_ERROR = "ACTION_BUCKET_INVALID_BUCKET_PARAMETERS"
SQL_ERROR = "ACTION_BUCKET_SQL_BUCKET_ERROR"
COUNTER_NAMES = ["requests", "errors"] + [
    f"{action}_{result}"
    for action in ("add", "delete", "replace")
    for result in ("success", "failure")
]


def normalize_action(action):
    return action.lower() if action and action.lower() in ACTIONS else None


def split_payload_lines(payload):
    if not payload:
        return [] if payload is None else [""]
    lines = re.split("\r\n|\r|\n", payload)
    while lines and not lines[-1]:
        lines.pop()
    return lines


@cache
def token(line):
    return line.strip("".join(map(chr, range(33)))).lower()


def malformed(text):
    return any(not re.match("[0-9a-fA-F]{2}", rest) for rest in text.split("%")[1:])


def as_long(text):
    if (
        text is not None
        and re.fullmatch("[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


@dataclass
class Request:
    seq: int
    ts: datetime
    raw_action: str
    params: dict
    payload: str
    error_id: str = None
    echo: list = field(default_factory=list)

    def __post_init__(self):
        self.action = normalize_action(self.raw_action)
        self.env = "dev" if self.params.get("isdev") == "1" else "prod"
        self.bucket_id = as_long(self.params.get("bucket_id"))
        self.tokens = set(map(token, split_payload_lines(self.payload)))
        self.echo = sorted(map(unquote_plus, self.tokens))
        self.values = set(self.echo)
        has_collision = self.action == REPLACE and len(self.values) < len(self.tokens)
        if not self.action:
            self.error_id = UNKNOWN_ACTION_ERROR
        elif self.bucket_id is None or not self.tokens:
            self.error_id = INVALID_PARAMETERS_ERROR
        elif has_collision or any(map(malformed, self.tokens)):
            self.error_id = SQL_ERROR

    @property
    def bucket(self):
        return self.env, self.bucket_id


def requests(tables):
    rows = sorted(tables["requests"], key=lambda row: row["seq"])
    return [
        Request(
            row["seq"],
            row["ts"],
            row["action"],
            dict(row["params"] or {}),
            row["payload"],
        )
        for row in rows
    ]


def accepted(tables):
    return [request for request in requests(tables) if not request.error_id]


def deduplicate_by_key(rows, key):
    return [row for _, row in sorted({row[key]: row for row in rows}.items())]


def call_to_request(call):
    """Parse a logged call into a Request, or return None if its URI does not match the route."""
    uri = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?]*", "", call["uri"] or "")
    path, _, query = uri.partition("?")
    segment = path.split("/")[3] if path.startswith("/admin/actions/") else ""
    if not segment:
        return None
    params = {}
    for pair in query.split("&"):
        name, _, value = pair.partition("=")
        if not malformed(name) and not malformed(value):
            params.setdefault(unquote_plus(name), unquote_plus(value))
    action = None if malformed(segment) else unquote(segment)
    return Request(call["call_id"], call["ts"], action, params, call["body"])


def parse_call_log(tables):
    return [
        (call, call_to_request(call))
        for call in deduplicate_by_key(tables["call_log"], "call_id")
    ]


def triple(row):
    return row["env"], row["bucket_id"], row["bucket_value"]


def buckets(rows):
    state = defaultdict(set)
    for env, bucket_id, value in map(triple, rows):
        state[env, bucket_id].add(value)
    return state


def flatten(state):
    return {(*bucket, value) for bucket, values in state.items() for value in values}


def apply_action(stored, action, values):
    return {ADD: stored | values, DELETE: stored - values, REPLACE: set(values)}[action]


def replay(state, ordered_requests):
    """Apply accepted requests to `state` in place; return each with its bucket's values before and after."""
    steps = []
    for request in ordered_requests:
        if not request.error_id:
            before = state[request.bucket]
            state[request.bucket] = apply_action(before, request.action, request.values)
            steps.append((request, before, state[request.bucket]))
    return steps


def steps(tables):
    return replay(buckets(tables["members"]), requests(tables))


def compute_final_state(tables, ordered_requests):
    state = buckets(tables["members"])
    replay(state, ordered_requests)
    return state


def get_counter_names(action, error_id):
    names = [] if error_id == UNKNOWN_ACTION_ERROR else ["requests"]
    if error_id:
        names.append("errors")
    if action and error_id in (None, SQL_ERROR):
        names.append(
            action.removeprefix("bucket-") + ("_failure" if error_id else "_success")
        )
    return names


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups

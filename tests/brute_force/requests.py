"""Expected results for the jobs that read, apply and respond to requests."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import accumulate, pairwise
from urllib.parse import unquote_plus

from tests.brute_force import service
from tests.brute_force.service import (
    ADD,
    DELETE,
    SQL_ERROR,
    REPLACE,
    accepted,
    flatten,
    requests,
)


def _get_raw_params(params):
    return params.get("bucket_id"), params.get("isdev")


def read_requests(tables):
    routed = [r for _, r in service.parse_call_log(tables) if r]
    return [
        (r.seq, r.ts, r.raw_action, *_get_raw_params(r.params), r.payload)
        for r in routed
    ]


class _RawJsonNumber(str):
    """A JSON number preserved as its original source text."""


def _to_json_text(value):
    if isinstance(value, list):
        return f"[{','.join(map(_to_json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(k)}:{_to_json_text(v)}" for k, v in value.items())
            + "}"
        )
    return str(value) if isinstance(value, _RawJsonNumber) else json.dumps(value)


def _parse_spooled_line(line):
    def to_text(value):
        return value if value is None or type(value) is str else _to_json_text(value)

    try:
        record = json.loads(
            line,
            parse_constant=int,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
        )
        seq = json.loads(line)["seq"]
        ts = record["ts"]
        params = record.get("params")
        parsed_ts = datetime.fromisoformat(ts)
    except (TypeError, ValueError, KeyError):
        return None
    is_valid = (
        type(seq) is int
        and -(2**63) <= seq < 2**63
        and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", ts)
        and isinstance(params, dict | None)
    )
    if not is_valid:
        return None
    return (
        seq,
        parsed_ts,
        *map(
            to_text,
            (
                record.get("action"),
                *_get_raw_params(params or {}),
                record.get("payload"),
            ),
        ),
    )


def load_request_files(tables):
    rows, seen = [], set()
    for line in service.deduplicate_by_key(tables["request_lines"], "line_id"):
        fields = _parse_spooled_line(line["raw_line"])
        if fields:
            rows.append(
                (line["line_id"], "repeat" if fields[0] in seen else "loaded", *fields)
            )
            seen.add(fields[0])
        else:
            rows.append((line["line_id"], "corrupt", *[None] * 6))
    return rows


def resolve_actions(tables):
    return [(r.seq, r.raw_action, r.action, bool(r.action)) for r in requests(tables)]


def route_environment(tables):
    return [(r.seq, *_get_raw_params(r.params), *r.bucket) for r in requests(tables)]


def validate_requests(tables):
    return [
        (r.seq, r.action, *r.bucket, bool(r.tokens), r.error_id in (None, SQL_ERROR))
        for r in requests(tables)
    ]


def extract_values(tables):
    return [
        (r.seq, r.action, *r.bucket, value)
        for r in accepted(tables)
        for value in r.values
    ]


def _get_error_message(request):
    if not request.action:
        return "unknown action type"
    if request.bucket_id is None:
        return "bucket_id must be a 64-bit integer"
    if not request.tokens:
        return "the payload has no values"
    if any(map(service.malformed, request.tokens)):
        return "a line has a malformed % escape"
    return "two different lines decode to the same value"


def classify_errors(tables):
    failed = [r for r in requests(tables) if r.error_id]
    return [
        (r.seq, r.ts, r.action, *r.bucket, r.error_id, _get_error_message(r))
        for r in failed
    ]


def apply_requests(tables):
    return flatten(service.compute_final_state(tables, requests(tables)))


apply_requests_database = stream_requests = apply_requests


def stream_calls(tables):
    return flatten(
        service.compute_final_state(
            tables, [r for _, r in service.parse_call_log(tables) if r]
        )
    )


def restore_members_as_of(tables):
    as_of = datetime(2025, 3, 6, 12, tzinfo=UTC)
    return flatten(
        service.compute_final_state(
            tables, [r for r in requests(tables) if r.ts <= as_of]
        )
    )


def rollback_changes(tables):
    actual = apply_requests(tables)
    target = restore_members_as_of(tables)
    return [
        (*member, "add" if member in target else "delete") for member in actual ^ target
    ]


def apply_requests_ignoring_case(tables):
    def index_by_collation_key(values):
        return {
            value.lower().rstrip(" "): value for value in sorted(values, reverse=True)
        }

    state = {
        bucket: index_by_collation_key(stored)
        for bucket, stored in service.buckets(tables["members"]).items()
    }
    for r in accepted(tables):
        stored, requested = state.get(r.bucket, {}), index_by_collation_key(r.values)
        if r.action == ADD:
            state[r.bucket] = requested | stored
        elif r.action == DELETE:
            state[r.bucket] = {
                key: value for key, value in stored.items() if key not in requested
            }
        elif len(requested) == len(r.tokens):
            state[r.bucket] = requested
    return [
        (*bucket, *entry)
        for bucket, stored in state.items()
        for entry in stored.items()
    ]


def apply_daily_runs(tables):
    ordered_requests = requests(tables)
    state = service.buckets(tables["members"])
    run_log = []
    run_days = dict(
        zip(
            (r.seq for r in ordered_requests),
            accumulate((r.ts.date() for r in ordered_requests), max),
        )
    )
    for day, run in service.group_by_key(
        ordered_requests, lambda r: run_days[r.seq]
    ).items():
        applied = service.replay(state, run)
        run_log.append(
            (day, run[0].seq, run[-1].seq, len(run), len(applied), len(flatten(state)))
        )
    return run_log


def load_spooled_requests(tables):
    return [
        {
            "seq": seq,
            "ts": ts.astimezone(UTC),
            "action": action,
            "params": [("bucket_id", bucket_id), ("isdev", isdev)],
            "payload": payload,
        }
        for _, status, seq, ts, action, bucket_id, isdev, payload in load_request_files(
            tables
        )
        if status == "loaded"
    ]


def apply_spooled_runs(tables):
    return apply_daily_runs({**tables, "requests": load_spooled_requests(tables)})


def compact_requests(tables):
    latest_requests = defaultdict(dict)
    replaced_buckets = set()
    for r in accepted(tables):
        if r.action == REPLACE:
            latest_requests[r.bucket].clear()
            replaced_buckets.add(r.bucket)
        latest_requests[r.bucket].update(dict.fromkeys(r.values, r))
    return [
        (*bucket, value, r.seq, r.action != DELETE, bucket in replaced_buckets)
        for bucket, request_by_value in latest_requests.items()
        for value, r in request_by_value.items()
    ]


def _compute_responses(tables, ordered_requests):
    """Pair each request with its response `data`, which is empty for rejected requests."""
    data = {}
    for r, before, after in service.replay(
        service.buckets(tables["members"]), ordered_requests
    ):
        if r.action == ADD:
            counts = dict(
                addedCount=len(after - before),
                totalCount=len(after),
                addedValues=r.echo,
            )
        else:
            counts = dict(oldValuesCount=len(before), newValuesCount=len(after))
        if r.action == DELETE:
            counts["deletedCount"] = len(before - after)
        data[r.seq] = {"bucketId": r.bucket_id, **counts}
    return [(r, data.get(r.seq, {})) for r in ordered_requests]


ADD_RESPONSE_FIELDS = ("addedCount", "totalCount", "addedValues")
DELETE_RESPONSE_FIELDS = ("oldValuesCount", "newValuesCount", "deletedCount")


def request_outcomes(tables):
    rows = []
    for r, data in _compute_responses(tables, requests(tables)):
        counts = map(data.get, ADD_RESPONSE_FIELDS + DELETE_RESPONSE_FIELDS)
        status = int(bool(data))
        rows.append(
            (r.seq, r.ts, r.env, r.action, r.bucket_id, status, *counts, r.error_id)
        )
    return rows


def _get_action_outcomes(tables, action, fields):
    return [
        (r.seq, *r.bucket, int(bool(data)), r.error_id, *map(data.get, fields))
        for r, data in _compute_responses(
            tables, [r for r in requests(tables) if r.action == action]
        )
    ]


def bucket_add_job(tables):
    return _get_action_outcomes(tables, ADD, ADD_RESPONSE_FIELDS)


def bucket_delete_job(tables):
    return _get_action_outcomes(tables, DELETE, DELETE_RESPONSE_FIELDS)


def bucket_replace_job(tables):
    return _get_action_outcomes(tables, REPLACE, DELETE_RESPONSE_FIELDS[:2])


def render_responses(tables):
    def to_compact_json(value):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    def uppercase_unicode_escapes(text):
        return re.sub(
            r"\\(?:u(....)|.)", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
        )

    rows = []
    for r, data in _compute_responses(tables, requests(tables)):
        if data:
            json_texts = to_compact_json(data), to_compact_json(
                {"status": 1, "data": data}
            )
            rows.append((r.seq, 200, None, *map(uppercase_unicode_escapes, json_texts)))
        else:
            body = to_compact_json(
                {"status": 0, "errorId": r.error_id, "errorMsg": _get_error_message(r)}
            )
            rows.append((r.seq, 400, r.error_id, None, body))
    return rows


def _get_sizes_before_and_after(tables, ordered_requests):
    """Map each request's seq to its bucket size before and after, or (None, None) if rejected."""
    sizes = defaultdict(lambda: (None, None))
    for r, before, after in service.replay(
        service.buckets(tables["members"]), ordered_requests
    ):
        sizes[r.seq] = len(before), len(after)
    return sizes


def stream_request_outcomes(tables):
    ordered_requests = requests(tables)
    sizes = _get_sizes_before_and_after(tables, ordered_requests)
    return [
        (r.seq, int(not r.error_id), r.error_id, *sizes[r.seq])
        for r in ordered_requests
    ]


def serve_call_log(tables):
    calls = service.parse_call_log(tables)
    sizes = _get_sizes_before_and_after(tables, [r for _, r in calls if r])
    return [
        (
            (
                r.seq,
                400 if r.error_id else 200,
                r.env,
                r.action,
                r.bucket_id,
                r.error_id,
                *sizes[r.seq],
            )
            if r
            else (call["call_id"], 404, *[None] * 6)
        )
        for call, r in calls
    ]


def membership_change_feed(tables):
    return [
        (r.seq, r.ts, *r.bucket, value, "inserted" if value in after else "deleted")
        for r, before, after in service.steps(tables)
        for value in before ^ after
    ]


def membership_history(tables):
    periods = defaultdict(
        list, {service.triple(row): [[None] * 4] for row in tables["members"]}
    )
    for seq, ts, env, bucket_id, value, change in membership_change_feed(tables):
        if change == "inserted":
            periods[env, bucket_id, value].append([seq, ts, None, None])
        else:
            periods[env, bucket_id, value][-1][2:] = seq, ts
    return [
        (*key, period_no, *span)
        for key, spans in periods.items()
        for period_no, span in enumerate(spans, 1)
    ]


def daily_bucket_sizes(tables):
    ordered_requests, rows = requests(tables), []
    edited_buckets = {r.bucket for r in ordered_requests if not r.error_id}
    previous_state = service.buckets(tables["members"])
    for day in sorted({r.ts.date() for r in ordered_requests}):
        state = service.compute_final_state(
            tables, [r for r in ordered_requests if r.ts.date() <= day]
        )
        rows += [
            (*b, day, len(state[b]), len(state[b]) - len(previous_state[b]))
            for b in edited_buckets
        ]
        previous_state = state
    return rows


def bucket_churn(tables):
    rows = []
    for bucket, steps in service.group_by_key(
        service.steps(tables), lambda s: s[0].bucket
    ).items():
        change_counts = Counter(
            value for _, before, after in steps for value in before ^ after
        )
        noop_count = sum(before == after for _, before, after in steps)
        inserted = sum(len(after - before) for _, before, after in steps)
        removed = sum(len(before - after) for _, before, after in steps)
        flapping = sum(count >= 3 for count in change_counts.values())
        sizes = len(steps[0][1]), len(steps[-1][2])
        rows.append(
            (*bucket, len(steps), noop_count, inserted, removed, flapping, *sizes)
        )
    return rows


def replace_impact(tables):
    rows = []
    for r, old, new in service.steps(tables):
        if r.action == REPLACE:
            is_wiped = new == {""} and bool(old - new)
            rows.append(
                (
                    r.seq,
                    *r.bucket,
                    len(old & new),
                    len(old - new),
                    len(new - old),
                    is_wiped,
                )
            )
    return rows


def failed_line_diagnosis(tables):
    rows = []
    for r in requests(tables):
        decoded_counts = Counter(
            unquote_plus(token) for token in r.tokens if not service.malformed(token)
        )
        for line_no, line in enumerate(
            service.split_payload_lines(r.payload) if r.error_id == SQL_ERROR else [], 1
        ):
            if service.malformed(service.token(line)):
                rows.append((r.seq, line_no, line, "malformed_escape"))
            elif (
                r.action == REPLACE
                and decoded_counts[unquote_plus(service.token(line))] > 1
            ):
                rows.append((r.seq, line_no, line, "collision"))
    return rows


def repeated_requests(tables):
    rows, runs = [], {}
    for r in accepted(tables):
        run = runs.get(r.bucket)
        if run and (run[-1].action, run[-1].values) == (r.action, r.values):
            rows.append((r.seq, *r.bucket, r.action, run[0].seq, len(run)))
            run.append(r)
        else:
            runs[r.bucket] = [r]
    return rows


def racing_requests(tables):
    edits = [
        (r, value)
        for r in accepted(tables)
        if r.action != REPLACE
        for value in r.values
    ]
    race_counts = Counter(
        (a.seq, b.seq, *b.bucket, b.action)
        for value_edits in service.group_by_key(
            edits, lambda edit: (edit[0].bucket, edit[1])
        ).values()
        for (a, _), (b, _) in pairwise(value_edits)
        if a.action != b.action and abs((a.ts - b.ts).total_seconds()) <= 120
    )
    return [(*pair, count) for pair, count in race_counts.items()]


def near_miss_deletes(tables):
    return [
        (r.seq, *r.bucket, requested, stored)
        for r, before, after in service.steps(tables)
        if r.action == DELETE
        for requested in r.values - before
        for stored in after
        if service.token(stored) == service.token(requested)
    ]


def misrouted_dev_repair(tables):
    rerouted_requests = requests(tables)
    for r in rerouted_requests:
        if r.params.get("isdev") not in (None, "1", "0", "false", ""):
            r.env = "dev"
    actual = apply_requests(tables)
    target = flatten(service.compute_final_state(tables, rerouted_requests))
    return [
        (*member, "add" if member in target else "delete") for member in actual ^ target
    ]

"""Expected results for the jobs that process lookups, counters, calls and logged responses."""

import math
import re
import statistics
from collections import Counter
from datetime import timedelta

from tests.brute_force import service
from tests.brute_force.service import (
    ACTIONS,
    COUNTER_NAMES,
    DELETE,
    SQL_ERROR,
    INVALID_PARAMETERS_ERROR,
    REPLACE,
    UNKNOWN_ACTION_ERROR,
    accepted,
    buckets,
    get_counter_names,
    group_by_key,
    deduplicate_by_key,
    requests,
    triple,
)


def minute(ts):
    return ts.replace(second=0, microsecond=0)


def _truncate_to_hour(ts):
    return minute(ts).replace(minute=0)


def _get_lookups(tables, *required):
    rows = deduplicate_by_key(tables["lookups"], "lookup_id")
    return [row for row in rows if all(row[name] is not None for name in required)]


def _get_complete_lookups(tables):
    return _get_lookups(tables, "ts", "env", "bucket_id", "bucket_value")


def _get_relevant_requests(requests_by_bucket, lookup):
    """Return the requests on the lookup's bucket that replace it or contain the lookup value."""
    env, bucket_id, value = triple(lookup)
    return [
        r
        for r in requests_by_bucket[env, bucket_id]
        if r.action == REPLACE or value in r.values
    ]


def lookup_members(tables):
    state = buckets(tables["members"])

    def classify_lookup(env, bucket_id, value):
        if None in (env, bucket_id, value):
            return "invalid"
        if not state[env, bucket_id]:
            return "empty_bucket"
        return "hit" if value in state[env, bucket_id] else "miss"

    return [
        (row["lookup_id"], classify_lookup(*triple(row)))
        for row in _get_lookups(tables)
    ]


def lookup_as_of(tables):
    members = set(map(triple, tables["members"]))
    requests_by_bucket = group_by_key(accepted(tables), lambda r: r.bucket)
    results = {row["lookup_id"]: (None, None) for row in _get_lookups(tables)}
    for row in _get_complete_lookups(tables):
        results[row["lookup_id"]] = triple(row) in members, None
        for r in _get_relevant_requests(requests_by_bucket, row):
            if r.ts <= row["ts"]:
                is_member = r.action != DELETE and row["bucket_value"] in r.values
                results[row["lookup_id"]] = is_member, r.seq
    return [(lookup_id, *result) for lookup_id, result in results.items()]


def bucket_usage(tables):
    lookups_by_bucket = group_by_key(
        _get_lookups(tables, "bucket_value"), lambda row: triple(row)[:2]
    )
    rows = []
    for bucket, stored in buckets(tables["members"]).items():
        hits = [
            row for row in lookups_by_bucket[bucket] if row["bucket_value"] in stored
        ]
        unused = stored - {row["bucket_value"] for row in hits}
        last_hit = max((row["ts"] for row in hits if row["ts"]), default=None)
        rows.append(
            (
                *bucket,
                len(stored),
                len(lookups_by_bucket[bucket]),
                len(hits),
                len(unused),
                last_hit,
            )
        )
    return rows


def stream_lookup_hits(tables):
    members = set(map(triple, tables["members"]))
    groups = group_by_key(
        _get_complete_lookups(tables),
        lambda row: (_truncate_to_hour(row["ts"]), *triple(row)[:2]),
    )
    return [
        (*key, len(rows), sum(triple(row) in members for row in rows))
        for key, rows in groups.items()
    ]


def stream_stale_lookups(tables):
    requests_by_bucket = group_by_key(accepted(tables), lambda r: r.bucket)
    rows = []
    for row in _get_complete_lookups(tables):
        ages = {
            r.seq: (row["ts"] - r.ts).total_seconds()
            for r in _get_relevant_requests(requests_by_bucket, row)
        }
        recent_seqs = [seq for seq, age in ages.items() if 0 <= age < 10]
        if recent_seqs:
            rows.append(
                (row["lookup_id"], *triple(row)[:2], len(recent_seqs), max(recent_seqs))
            )
    return rows


def _compute_counters(request_batch):
    counts = Counter(
        name for r in request_batch for name in get_counter_names(r.action, r.error_id)
    )
    return [(name, counts[name]) for name in COUNTER_NAMES]


def action_counters(tables):
    return _compute_counters(requests(tables))


def stream_counters(tables):
    requests_by_minute = group_by_key(requests(tables), lambda r: minute(r.ts))
    return [
        (start, *count)
        for start, group in requests_by_minute.items()
        for count in _compute_counters(group)
    ]


counters_per_interval = stream_counters


def stream_error_alerts(tables):
    request_counts = Counter()
    error_counts = Counter()
    for r in requests(tables):
        for offset_minutes in (r.ts.minute % 5, r.ts.minute % 5 + 5):
            start = minute(r.ts) - timedelta(minutes=offset_minutes)
            request_counts[start] += 1
            error_counts[start] += bool(r.error_id)
    windows = [
        (start, n, error_counts[start], error_counts[start] / n)
        for start, n in request_counts.items()
    ]
    return [window for window in windows if window[1] >= 5 and window[3] > 0.25]


def stream_edit_sessions(tables):
    sessions = []
    for r in sorted(accepted(tables), key=lambda r: (r.bucket, r.ts)):
        previous = sessions[-1][-1] if sessions else None
        if (
            not previous
            or previous.bucket != r.bucket
            or r.ts - previous.ts > timedelta(minutes=30)
        ):
            sessions.append([])
        sessions[-1].append(r)
    rows = []
    for edits in sessions:
        counts = [sum(r.action == action for r in edits) for action in ACTIONS]
        last_seq = max(r.seq for r in edits)
        rows.append((*edits[0].bucket, edits[0].ts, edits[-1].ts, *counts, last_seq))
    return rows


def stream_counter_rollup(tables):
    flushes = [
        row
        for row in deduplicate_by_key(tables["counter_flushes"], "flush_id")
        if row["n"] is not None
    ]
    hourly_groups = group_by_key(
        flushes, lambda row: (_truncate_to_hour(row["window_start"]), row["counter"])
    )
    return [
        (
            *key,
            sum(row["n"] for row in rows),
            len(rows),
            len({row["node"] for row in rows}),
        )
        for key, rows in hourly_groups.items()
    ]


def outcome_rollup(tables):
    def get_rollup_key(r, depth):
        return (str(r.ts.date()), r.env, r.action or "unknown")[:depth] + ("all",) * (
            3 - depth
        )

    keyed_requests = [
        (get_rollup_key(r, depth), r) for r in requests(tables) for depth in range(4)
    ]
    rows = []
    for key, group in group_by_key(keyed_requests, lambda pair: pair[0]).items():
        errors = Counter(r.error_id for _, r in group)
        counts = [
            errors[error_id]
            for error_id in (
                None,
                UNKNOWN_ACTION_ERROR,
                INVALID_PARAMETERS_ERROR,
                SQL_ERROR,
            )
        ]
        edited_buckets = {r.bucket for _, r in group if not r.error_id}
        rows.append((*key, len(group), *counts, len(edited_buckets)))
    return rows or [("all", "all", "all", 0, 0, 0, 0, 0, 0)]


def caller_report(tables):
    def get_caller(pair):
        return "unknown" if pair[0]["caller"] is None else pair[0]["caller"]

    rows = []
    for caller, calls in group_by_key(
        service.parse_call_log(tables), get_caller
    ).items():
        edited_buckets = [r.bucket for _, r in calls if r and not r.error_id]
        errors = sorted(r.error_id for _, r in calls if r and r.error_id)
        unrouted = sum(r is None for _, r in calls)
        top_error = statistics.mode(errors) if errors else None
        rows.append(
            (
                caller,
                len(calls),
                unrouted,
                len(errors),
                len(edited_buckets),
                len(set(edited_buckets)),
                top_error,
            )
        )
    return rows


def call_cost_model(tables):
    timings = [
        (r.action, len(r.tokens), call["elapsed_ms"])
        for call, r in service.parse_call_log(tables)
        if r and not r.error_id and call["elapsed_ms"] is not None
    ]
    rows = []
    for action, points in group_by_key(timings, lambda point: point[0]).items():
        _, xs, ys = zip(*points)
        if len(set(xs)) == 1:
            rows.append((action, len(xs), None, None, None, None))
            continue
        slope, intercept = statistics.linear_regression(xs, ys)
        rmse = math.sqrt(
            statistics.fmean((intercept + slope * x - y) ** 2 for x, y in zip(xs, ys))
        )
        tokens_at_timeout = (120_000 - intercept) / slope if slope > 0 else None
        rows.append((action, len(xs), intercept, slope, rmse, tokens_at_timeout))
    return rows


_RESPONSE_FIELDS = {
    "add": ["bucketId", "addedCount", "totalCount"],
    "delete": ["bucketId", "oldValuesCount", "newValuesCount", "deletedCount"],
    "replace": ["bucketId", "oldValuesCount", "newValuesCount"],
}


def _parse_response_body(body):
    def match_body(*parts):
        return re.fullmatch("[ \t\r\n]*".join(["", *parts, ""]), body or "", re.DOTALL)

    error_id_parts = '"errorId"', ":", '"([A-Z_]+)"'
    if match := match_body(
        "{",
        '"status"',
        ":",
        "0",
        ",",
        *error_id_parts,
        ",",
        '"errorMsg"',
        ":",
        '".*"',
        "}",
    ):
        return "error", {"errorId": match[1]}
    for kind, names in _RESPONSE_FIELDS.items():
        parts = [
            part for name in names for part in (",", f'"{name}"', ":", "(-?[0-9]+)")
        ][1:]
        if kind == "add":
            parts += [",", '"addedValues"', ":", r"\[.*\]"]
        match = match_body(
            "{", '"status"', ":", "1", ",", '"data"', ":", "{", *parts, ",?", "}", "}"
        )
        if match and None not in (
            numbers := list(map(service.as_long, match.groups()))
        ):
            return kind, dict(zip(names, numbers))
    return "unreadable", {}


def _parse_logged_responses(tables):
    responses = deduplicate_by_key(tables["response_log"], "response_id")
    return [(row, *_parse_response_body(row["body"])) for row in responses]


def parse_response_log(tables):
    names = [*_RESPONSE_FIELDS["add"], *_RESPONSE_FIELDS["delete"][1:], "errorId"]
    return [
        (row["response_id"], kind, *map(fields.get, names))
        for row, kind, fields in _parse_logged_responses(tables)
    ]


def response_size_gaps(tables):
    rows, last_by_bucket = [], {}
    for row, kind, fields in _parse_logged_responses(tables):
        if kind not in _RESPONSE_FIELDS or row["env"] is None:
            continue
        if kind == "add":
            before = fields["totalCount"] - fields["addedCount"]
            after = fields["totalCount"]
        else:
            before = fields["oldValuesCount"]
            after = fields["newValuesCount"]
        bucket = row["env"], fields["bucketId"]
        if bucket in last_by_bucket and last_by_bucket[bucket][1] != before:
            rows.append((row["response_id"], *bucket, *last_by_bucket[bucket], before))
        last_by_bucket[bucket] = row["response_id"], after
    return rows


def reconcile_counters(tables):
    flushed, logged = Counter(), Counter()
    for row in deduplicate_by_key(tables["counter_flushes"], "flush_id"):
        if row["counter"] in COUNTER_NAMES:
            flushed[row["node"], minute(row["window_start"]), row["counter"]] += (
                row["n"] or 0
            )
    for row, kind, fields in _parse_logged_responses(tables):
        action = service.normalize_action(
            row["action"] if kind == "error" else f"bucket-{kind}"
        )
        for name in (
            []
            if kind == "unreadable"
            else get_counter_names(action, fields.get("errorId"))
        ):
            logged[row["node"], minute(row["ts"]), name] += 1
    keys = {*flushed, *logged}
    return [
        (*key, flushed[key], logged[key]) for key in keys if flushed[key] != logged[key]
    ]

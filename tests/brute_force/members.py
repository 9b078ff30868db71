"""Expected results for the jobs that process stored members, staged uploads and member copies."""

from bisect import bisect_right
from collections import Counter
from itertools import combinations, permutations
from string import hexdigits

from tests.brute_force import service
from tests.brute_force.service import (
    ADD,
    DELETE,
    REPLACE,
    buckets,
    flatten,
    group_by_key,
    triple,
)


def _get_valid_rows(rows):
    return [
        row for row in rows if row["env"] in ("prod", "dev") and None not in triple(row)
    ]


def _get_staged_rows(tables, action):
    valid_rows = _get_valid_rows(tables["staged_values"])
    return [
        row for row in valid_rows if service.normalize_action(row["action"]) == action
    ]


def _get_latest_replacements(tables):
    """Return the id and values of the latest replace upload for each bucket."""
    latest = {}
    for bucket, rows in group_by_key(
        _get_staged_rows(tables, REPLACE), lambda row: triple(row)[:2]
    ).items():
        latest_id = max(row["upload_id"] for row in rows)
        latest[bucket] = latest_id, {
            row["bucket_value"] for row in rows if row["upload_id"] == latest_id
        }
    return latest


def _get_selected_buckets(tables):
    selected = {(row["env"], row["bucket_id"]) for row in tables["bucket_picks"]}
    return {bucket for bucket in selected if None not in bucket}


def _get_member_set(tables):
    return set(map(triple, tables["members"]))


def scan_members(tables):
    selected = _get_selected_buckets(tables)
    return [member for member in _get_member_set(tables) if member[:2] in selected]


export_members_database = scan_members


def bucket_counts(tables):
    state = buckets(tables["members"])
    return [(*bucket, len(state[bucket])) for bucket in _get_selected_buckets(tables)]


def bucket_add(tables):
    return _get_member_set(tables) | set(map(triple, _get_staged_rows(tables, ADD)))


def bucket_delete(tables):
    return _get_member_set(tables) - set(map(triple, _get_staged_rows(tables, DELETE)))


def bucket_replace(tables):
    replacements = {
        bucket: values
        for bucket, (_, values) in _get_latest_replacements(tables).items()
    }
    return flatten(buckets(tables["members"]) | replacements)


def add_report(tables):
    state = buckets(tables["members"])
    return [
        (*bucket, len(values), len(values - state[bucket]), len(values | state[bucket]))
        for bucket, values in buckets(_get_staged_rows(tables, ADD)).items()
    ]


def delete_report(tables):
    state = buckets(tables["members"])
    return [
        (
            *bucket,
            len(state[bucket]),
            len(state[bucket] & values),
            len(state[bucket] - values),
        )
        for bucket, values in buckets(_get_staged_rows(tables, DELETE)).items()
    ]


def replace_report(tables):
    state = buckets(tables["members"])
    return [
        (*bucket, upload_id, len(state[bucket]), len(values))
        for bucket, (upload_id, values) in _get_latest_replacements(tables).items()
    ]


def merge_staged_uploads(tables):
    state = buckets(tables["members"])
    before = _get_member_set(tables)
    for _, rows in sorted(
        group_by_key(tables["staged_values"], lambda row: row["upload_id"]).items()
    ):
        for action in (REPLACE, ADD, DELETE):
            for bucket, values in buckets(
                _get_staged_rows({"staged_values": rows}, action)
            ).items():
                state[bucket] = service.apply_action(state[bucket], action, values)
    return [
        (*row, "deleted" if row in before else "inserted")
        for row in before ^ flatten(state)
    ]


def promote_dev_buckets(tables):
    state = buckets(tables["members"])
    for env, bucket_id in _get_selected_buckets(tables):
        if env == "dev" and state[env, bucket_id]:
            state["prod", bucket_id] = state[env, bucket_id]
    return flatten(state)


def restore_from_copy(tables):
    return set(map(triple, _get_valid_rows(tables["member_copy"])))


def copy_diff(tables):
    members = _get_member_set(tables)
    copy_counts = Counter(map(triple, _get_valid_rows(tables["member_copy"])))
    return [
        *((*row, "missing", 0) for row in members - set(copy_counts)),
        *((*row, "extra", n) for row, n in copy_counts.items() if row not in members),
        *(
            (*row, "repeated", n)
            for row, n in copy_counts.items()
            if row in members and n > 1
        ),
    ]


def env_drift(tables):
    state, rows = buckets(tables["members"]), []
    for bucket_id in {bucket_id for env, bucket_id in state if env in ("prod", "dev")}:
        prod = state["prod", bucket_id]
        dev = state["dev", bucket_id]
        if prod and dev:
            status = "equal" if prod == dev else "different"
        else:
            status = "prod_only" if prod else "dev_only"
        rows.append(
            (bucket_id, len(prod & dev), len(prod - dev), len(dev - prod), status)
        )
    return rows


def bucket_size_profile(tables):
    state, rows = buckets(tables["members"]), []
    size_bins = group_by_key(
        state, lambda bucket: (bucket[0], 2 ** (len(state[bucket]).bit_length() - 1))
    )
    for key, bin_buckets in size_bins.items():
        values = [value for bucket in bin_buckets for value in state[bucket]]
        largest = max(sorted(bin_buckets), key=lambda bucket: len(state[bucket]))
        value_bytes = len("".join(values).encode())
        rows.append(
            (
                *key,
                len(bin_buckets),
                len(values),
                value_bytes,
                len(state[largest]),
                largest[1],
            )
        )
    return rows


def value_reach(tables):
    env_counts = Counter((value, env) for env, _, value in _get_member_set(tables))
    prod_counts = {value: env_counts[value, "prod"] for value, _ in env_counts}
    sorted_counts = sorted(prod_counts.values())
    return [
        (
            value,
            n,
            env_counts[value, "dev"],
            1 + len(sorted_counts) - bisect_right(sorted_counts, n),
        )
        for value, n in prod_counts.items()
    ]


def stored_value_audit(tables):
    def check_value(value):
        escapes = [rest[:2] for rest in value.split("%")[1:] if len(rest) >= 2]
        return {
            "empty": not value,
            "upper_case": value.lower() != value,
            "padded": any(
                char <= " " or char == "\xa0" for char in value[:1] + value[-1:]
            ),
            "control": any(char < " " for char in value),
            "still_encoded": any(set(escape) <= set(hexdigits) for escape in escapes),
        }

    return [
        (*row, issue)
        for row in _get_member_set(tables)
        for issue, found in check_value(row[2]).items()
        if found
    ]


def collation_collisions(tables):
    groups = group_by_key(
        _get_member_set(tables), lambda row: (*row[:2], row[2].lower().rstrip(" "))
    )
    return [
        (*key, len(rows), min(rows)[2]) for key, rows in groups.items() if len(rows) > 1
    ]


def identical_buckets(tables):
    state = buckets(tables["members"])
    groups = group_by_key(
        state, lambda bucket: (bucket[0], frozenset(state[bucket]))
    ).values()
    return [
        (*b, min(g)[1], len(g), len(state[b])) for g in groups if len(g) > 1 for b in g
    ]


def get_non_blank_buckets(tables):
    return buckets(row for row in tables["members"] if row["bucket_value"])


def similar_buckets(tables, threshold=0.5):
    state, rows = get_non_blank_buckets(tables), []
    for a, b in combinations(sorted(state), 2):
        intersection_size = len(state[a] & state[b])
        union_size = len(state[a]) + len(state[b]) - intersection_size
        if a[0] == b[0] and intersection_size >= threshold * union_size:
            rows.append(
                (
                    *a,
                    b[1],
                    intersection_size,
                    union_size,
                    intersection_size / union_size,
                )
            )
    return rows


def contained_buckets(tables):
    state = get_non_blank_buckets(tables)
    pairs = [
        (a, b)
        for a, b in permutations(state, 2)
        if a[0] == b[0] and state[a] < state[b]
    ]
    rows = []
    for bucket, superset_pairs in group_by_key(pairs, lambda pair: pair[0]).items():
        parent_size, parent_id = min((len(state[b]), b[1]) for _, b in superset_pairs)
        rows.append(
            (*bucket, len(state[bucket]), len(superset_pairs), parent_id, parent_size)
        )
    return rows


def bucket_families(tables):
    state = get_non_blank_buckets(tables)
    clusters = {bucket: {bucket} for bucket in state}
    for env, a, b, *_ in similar_buckets(tables):
        merged = clusters[env, a] | clusters[env, b]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            *bucket,
            min(cluster)[1],
            len(cluster),
            len(set().union(*map(state.get, cluster))),
        )
        for bucket, cluster in clusters.items()
    ]

"""Find requests that failed, raced, were repeated, or had an unintended effect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.functions import params, payloads
from setwarden.functions.text import loose_key, url_decode
from setwarden.functions.times import MICROS_PER_SECOND
from setwarden.model import (
    BUCKET_KEY,
    DELETE,
    DEV,
    FAILED_CHANGE_ERROR,
    MEMBER_KEY,
    REPLACE,
    REQUEST_TIMEOUT_SECONDS,
)
from setwarden.operators import intake
from setwarden.operators.compaction import compute_repair_operations
from setwarden.operators.lookups import with_last_mention
from setwarden.operators.replay import IS_STILL_PRESENT, RequestLog
from setwarden.plans import scans
from setwarden.plans.checkpoints import checkpoint, checkpoint_with_count
from setwarden.plans.joins import join_skewed, prefilter_by_keys, union_by_name

_NEAR_MISS_COLUMNS = ("seq", *BUCKET_KEY, "requested_value", "stored_value")


def find_failed_lines(checked_requests: DataFrame) -> DataFrame:
    """Return the payload lines that failed a request: malformed escapes and replace collisions."""
    indexed_lines = F.posexplode(payloads.split_lines(F.col("payload"))).alias(
        "at", "raw_line"
    )
    lines = checkpoint(
        checked_requests.filter(F.col("error_id") == FAILED_CHANGE_ERROR)
        .select("seq", "action", indexed_lines)
        .withColumn("token", loose_key("raw_line"))
        .withColumn("value", url_decode(F.col("token")))
    )
    collisions = (
        lines.filter(f"action = '{REPLACE}'")
        .groupBy("seq", "value")
        .agg(F.expr("min(token) != max(token) AS collides"))
        .filter("collides")
    )
    colliding_lines = join_skewed(lines, collisions, ["seq", "value"], "left_semi")
    return union_by_name(lines.filter("value IS NULL"), colliding_lines).selectExpr(
        "seq",
        "at + 1 AS line_no",
        "raw_line",
        "IF(value IS NULL, 'malformed_escape', 'collision') AS reason",
    )


def find_repeated_requests(requests: DataFrame) -> DataFrame:
    """Return accepted requests with the same action and values as their bucket's previous request.

    `first_seq` is the first request in the run of duplicates, and `repeat_no` is the offset from
    it. Requests are compared by a SHA-256 digest of their sorted values to avoid shuffling payloads.
    """
    digest_expr = (
        "unhex(sha2(to_json(struct(action, sort_array(array_distinct(values)))), 256))"
    )
    digests = requests.selectExpr(
        "seq", *BUCKET_KEY, "action", f"{digest_expr} AS digest"
    )
    run_start = F.expr("IF(digest <=> last_digest, NULL, struct(seq, position))")
    runs = scans.scan(
        digests,
        BUCKET_KEY,
        ["seq"],
        {
            "last_digest": scans.previous(F.col("digest")),
            "position": scans.total(F.lit(1)),
        },
        {"run": scans.running_max(run_start)},
    )
    return runs.filter("digest = last_digest").selectExpr(
        "seq",
        *BUCKET_KEY,
        "action",
        "run.seq AS first_seq",
        "position - run.position AS repeat_no",
    )


def find_racing_requests(
    log: RequestLog, within_seconds: int = REQUEST_TIMEOUT_SECONDS
) -> DataFrame:
    """Return add/delete pairs on the same value that may have been in flight concurrently.

    Only consecutive edits of a value are compared, so the cost is linear in the number of listings.
    """
    edits = log.listings.filter(f"action != '{REPLACE}'")
    gap_micros = "abs(unix_micros(ts) - unix_micros(rival.ts))"
    return (
        log.by_value.scan(
            edits, {"rival": scans.previous(F.struct("seq", "ts", "action"))}
        )
        .filter(
            f"action != rival.action AND {gap_micros} <= {within_seconds * MICROS_PER_SECOND}"
        )
        .selectExpr(
            "rival.seq AS first_seq",
            "seq AS second_seq",
            *BUCKET_KEY,
            "action AS last_action",
        )
        .groupBy("first_seq", "second_seq", *BUCKET_KEY, "last_action")
        .agg(F.count("*").alias("value_count"))
    )


def find_near_miss_deletes(members: DataFrame, log: RequestLog) -> DataFrame:
    """Return deletes that missed because the stored value differed only in case or padding.

    Each value to delete is first joined to the spelling variants that its bucket ever held. Only
    those few candidates are then checked against the state before and after their request.
    """
    probes, probe_count = checkpoint_with_count(
        _find_spelling_variants(members, log)
        .selectExpr(
            "*", "explode(array(requested_value, stored_value)) AS bucket_value"
        )
        .withColumn("after", F.expr("IF(bucket_value = stored_value, true, NULL)"))
    )
    # Nulls sort first, so within one seq: requested-value probe, listing, stored-value probe.
    order_by = ["seq", "after", "action"]
    return (
        with_last_mention(probes, probes, probe_count, members, log, order_by)
        .groupBy(*_NEAR_MISS_COLUMNS)
        .agg(F.expr(f"every(({IS_STILL_PRESENT}) = (after IS NOT NULL)) AS missed"))
        .filter("missed")
        .drop("missed")
    )


def _find_spelling_variants(members: DataFrame, log: RequestLog) -> DataFrame:
    """Pair each value in a delete with every case or padding variant that its bucket ever held."""

    def with_loose_key(df: DataFrame, value_alias: str) -> DataFrame:
        keyed_df = df.withColumn("loose_key", loose_key("bucket_value"))
        return keyed_df.withColumnRenamed("bucket_value", value_alias)

    join_key = [*BUCKET_KEY, "loose_key"]
    is_delete = F.col("action") == DELETE
    historical_members = union_by_name(
        members, log.listings.filter(~is_delete).select(*MEMBER_KEY).distinct()
    )
    delete_keys = with_loose_key(log.listings.filter(is_delete), "requested_value")
    variants = prefilter_by_keys(
        with_loose_key(historical_members, "stored_value"),
        delete_keys,
        join_key,
        log.listed_count,
    )
    deletes = with_loose_key(
        log.listings_between_replaces().filter(is_delete), "requested_value"
    )
    return (
        join_skewed(deletes, variants, join_key, "inner")
        .filter("requested_value != stored_value")
        .select(*_NEAR_MISS_COLUMNS, "cleared_seq")
        .distinct()
    )


def compute_misrouting_repairs(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the adds and deletes that undo requests routed to prod by a mistyped dev flag.

    The requests are replayed with both the actual and the intended routing, and the results are
    diffed. Unaffected bucket ids give the same result in both, so they are filtered out when that
    is cheap.
    """
    is_misrouted = params.has_mistyped_dev_flag(F.col("params"))
    routed_requests = intake.route_requests(requests)
    affected_ids, id_count = checkpoint_with_count(
        routed_requests.filter(is_misrouted).select("bucket_id").distinct()
    )
    affected_members = prefilter_by_keys(members, affected_ids, ["bucket_id"], id_count)
    actual_requests = checkpoint(
        intake.check_requests(
            prefilter_by_keys(routed_requests, affected_ids, ["bucket_id"], id_count)
        )
        .filter("error_id IS NULL")
        .select(*intake.ACCEPTED_COLUMNS, is_misrouted.alias("misrouted"))
    )
    intended_requests = actual_requests.withColumn(
        "env", F.expr(f"IF(misrouted, '{DEV}', env)")
    )
    return compute_repair_operations(
        affected_members, actual_requests, intended_requests
    )

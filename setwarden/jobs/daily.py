"""Apply the request log incrementally in daily runs, resuming after the last committed run."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from setwarden.functions.times import DAY_SECONDS, period_index
from setwarden.jobs._inputs import SourceTables
from setwarden.operators import spool
from setwarden.operators.compaction import compute_net_operations
from setwarden.operators.intake import check_requests
from setwarden.operators.replay import RequestLog, compute_request_outcomes
from setwarden.sources import membership
from setwarden.sources.store import Store, StoreVersion

# Store `run_day` as days since the Unix epoch, as Python dates can't represent extreme timestamps.
_LEDGER_ENTRY_SCHEMA = (
    "STRUCT<run_day INT, first_seq BIGINT, last_seq BIGINT, request_count BIGINT,"
    " accepted_count BIGINT, member_count BIGINT>"
)


def apply_daily_runs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply unprocessed requests to `output`, one run per day, and return the run ledger.

    A run starts at the first request dated later than all preceding ones, so requests with
    out-of-order timestamps are still applied in sequence. Each run commits the membership together
    with its ledger entry, and an interrupted job resumes after the last entry. Other jobs may
    modify the membership in `output` before and between runs.
    """
    inputs = SourceTables(spark, source)
    version = membership.seed_if_empty(Store(spark, output), inputs.members)
    return _apply_runs(version, inputs.checked_requests(), "ledger")


def apply_spooled_runs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply requests from spooled JSON lines in daily runs, tracked in a separate ledger.

    Writes corrupt and duplicate lines to `line_quarantine`.
    """
    inputs = SourceTables(spark, source)
    lines_df = spool.load_lines(inputs.table("request_lines"))
    version = membership.seed_if_empty(Store(spark, output), inputs.members)
    version = version.commit({"line_quarantine": spool.get_quarantined_lines(lines_df)})
    return _apply_runs(
        version, check_requests(spool.get_loaded_requests(lines_df)), "spool_ledger"
    )


def _apply_runs(
    version: StoreVersion, requests_df: DataFrame, ledger_name: str
) -> DataFrame:
    ledger = version.note.get(ledger_name, [])
    log = RequestLog(
        requests_df.filter(F.col("seq") > ledger[-1]["last_seq"])
        if ledger
        else requests_df
    )
    if log.accepted_count:
        version = membership.compact_if_needed(version)
    members_df = membership.read_members(version)
    runs = _summarize_pending_runs(members_df, log, ledger)
    member_count = members_df.count() if runs else 0
    for run in runs:
        entry = run.asDict()
        member_count += entry.pop("growth")
        ledger = _upsert_ledger_entry(ledger, {**entry, "member_count": member_count})
        batch_df = log.accepted.filter(
            F.col("seq").between(run.first_seq, run.last_seq)
        )
        changes = membership.build_incremental_changes(
            version, compute_net_operations(batch_df)
        )
        version = version.commit(changes, **{ledger_name: ledger})
    entries = F.from_json(F.lit(json.dumps(ledger)), f"ARRAY<{_LEDGER_ENTRY_SCHEMA}>")
    ledger_df = version.store.spark.tvf.inline(entries)
    return ledger_df.withColumn("run_day", F.date_from_unix_date("run_day"))


def _summarize_pending_runs(
    members_df: DataFrame, log: RequestLog, ledger: list[dict]
) -> list[Row]:
    """Summarize all pending runs in one replay, collecting only one row per day to the driver."""
    last_run_day = F.lit(ledger[-1]["run_day"] if ledger else None)
    day = F.greatest(period_index("ts", DAY_SECONDS), last_run_day)
    first_seqs = log.requests.groupBy(day).min("seq").collect()
    if not first_seqs:
        return []
    runs_df = (
        compute_request_outcomes(members_df, log)
        .groupBy(_assign_run_day(first_seqs))
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("request_count"),
            F.sum("status").alias("accepted_count"),
            F.expr("coalesce(sum(size_after - size_before), 0) AS growth"),
        )
    )
    return sorted(runs_df.collect(), key=lambda run: run.first_seq)


def _assign_run_day(first_seqs: list[Row]) -> Column:
    """Return the latest day in `first_seqs` whose minimum `seq` is at most the row's `seq`."""
    day_exprs = [
        f"IF(seq >= {first_seq}, {day}, NULL)" for day, first_seq in first_seqs
    ]
    return F.expr(f"array_max(array({', '.join(day_exprs)})) AS run_day")


def _upsert_ledger_entry(ledger: list[dict], entry: dict) -> list[dict]:
    """Append a run to the ledger, or merge it into the last entry if both have the same day."""
    if not ledger or ledger[-1]["run_day"] != entry["run_day"]:
        return [*ledger, entry]
    *earlier_entries, last_entry = ledger
    totals = {
        name: last_entry[name] + entry[name]
        for name in ("request_count", "accepted_count")
    }
    return [*earlier_entries, {**entry, **totals, "first_seq": last_entry["first_seq"]}]

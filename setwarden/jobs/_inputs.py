"""Shared access to job input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from setwarden.operators import intake
from setwarden.operators.replay import RequestLog
from setwarden.sources.membership import read_members
from setwarden.sources.store import Store
from setwarden.sources.tables import read_table

MEMBERS_STORE_SETTING = "spark.setwarden.membersStore"


@dataclass(frozen=True)
class SourceTables:
    """Reader for a source directory's tables and its requests at each preprocessing stage."""

    spark: SparkSession
    source: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    def members(self) -> DataFrame:
        """Read `members` from the store set in the session config, defaulting to the source."""
        root = self.spark.conf.get(MEMBERS_STORE_SETTING, None)
        return (
            read_members(Store(self.spark, root).latest())
            if root
            else self.table("members")
        )

    def checked_requests(self) -> DataFrame:
        return intake.check_requests(self.table("requests"))

    def accepted_requests(self) -> DataFrame:
        return intake.accepted(self.checked_requests())

    def request_log(self) -> RequestLog:
        return RequestLog(self.checked_requests())

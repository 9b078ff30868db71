"""Parse and normalize a request's action name and parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from setwarden.functions.text import parse_long
from setwarden.model import ACTIONS, DEV, PROD

# The only two supported parameters, and the flag value that selects dev.
BUCKET_ID = "bucket_id"
IS_DEV = "isdev"
DEV_FLAG = "1"

RECOGNIZED_DEV_FLAGS = (DEV_FLAG, "0", "false", "")


def normalize_action(action: Column | str) -> Column:
    """Return the lowercased action name, or null if it is not in `ACTIONS`."""
    name = F.lower(action)
    return F.when(name.isin(*ACTIONS), name)


def resolve_env(params: Column) -> Column:
    """Return dev only for exactly `isdev=1`. Anything else, including `true`, resolves to prod."""
    return F.when(params[IS_DEV] == DEV_FLAG, DEV).otherwise(PROD)


def parse_bucket_id(params: Column) -> Column:
    """Return the bucket id, or null if it is missing or not a plain 64-bit integer."""
    return parse_long(params[BUCKET_ID])


def has_mistyped_dev_flag(params: Column) -> Column:
    """Check for an `isdev` value such as `true` that likely meant dev but resolves to prod."""
    flag = params[IS_DEV]
    return flag.isNotNull() & ~flag.isin(*RECOGNIZED_DEV_FLAGS)


def raw_params(params: Column) -> list[Column]:
    """Return the unparsed `bucket_id` and `isdev` parameters as top-level columns."""
    return [params[BUCKET_ID].alias("bucket_id_raw"), params[IS_DEV].alias("isdev_raw")]

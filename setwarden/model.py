"""Constants shared by all modules: keys, actions, error ids and counters."""

# A bucket is a set of strings. It has no row of its own, only one row per member.
BUCKET_KEY = ("env", "bucket_id")
MEMBER_KEY = ("env", "bucket_id", "bucket_value")

PROD = "prod"
DEV = "dev"
ENVS = (PROD, DEV)

# Action names sent in requests, and error ids returned in responses.
ADD = "bucket-add"
DELETE = "bucket-delete"
REPLACE = "bucket-replace"
ACTIONS = (ADD, DELETE, REPLACE)

UNKNOWN_ACTION_ERROR = "ACTION_UNKNOWN_ACTION_TYPE"
INVALID_PARAMETERS_ERROR = "ACTION_BUCKET_INVALID_BUCKET_PARAMETERS"
FAILED_CHANGE_ERROR = "ACTION_BUCKET_SQL_BUCKET_ERROR"

# The short name of each action, as used in counter names and parsed responses.
ACTION_VERBS = {ADD: "add", DELETE: "delete", REPLACE: "replace"}

COUNTERS = (
    "requests",
    "errors",
    "add_success",
    "add_failure",
    "delete_success",
    "delete_failure",
    "replace_success",
    "replace_failure",
)

# Service timings: the request timeout, the readers' cache refresh interval, and the reporting
# interval for counters and latencies.
REQUEST_TIMEOUT_SECONDS = 120
CACHE_REFRESH_SECONDS = 10
METRICS_INTERVAL_SECONDS = 60

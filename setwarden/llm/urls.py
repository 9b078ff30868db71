"""URL filtering by hashed host-suffix and path-prefix expressions.

A rule such as `example.net/en/` matches its host and all subdomains when the URL path starts with
the rule's path. Instead of testing every rule, each URL is expanded into the few expressions that
a matching rule could equal. These are joined to the rules on a short prefix of their SHA-256
digests, and each candidate match is verified against the full digest. Only Spark SQL expressions
are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setwarden.llm.columns import left_join_on_key, ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 32 * 1024**2
_BYTES_PER_RULE = 100


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small in-memory collection of `(verdict, host, path)` rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add `host`, `path`, the winning `rule` and its `verdict` to a DataFrame with a `url` column.

    `rules` has `verdict` (allow or block), `host` and `path`, and may be of any size. The longest
    matching rule wins; ties go to block, then to the longer host. If no rule matches, `rule` is
    null and the verdict is `default`. `prefix_bytes` (1 to 7) is the width of the join key and does
    not affect the result.

    The host is the text after the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased,
    and the path runs from there up to `?` or `#`. Both are empty if the URL is null or has no
    `://`. Rules without a host or a known verdict are ignored, and a null rule path matches every
    path. Duplicate rows are preserved. However long a URL is, it is expanded only to the host
    depths and path lengths that occur in the rules.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7")
    url = text_or_empty("url")
    parsed_pages = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)),
            "path": F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
        }
    )
    valid_rules = rules.select(
        "verdict",
        ascii_lower(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    ).filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    rule_stats = valid_rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("host_depths"),
        F.collect_set(F.length("path")).alias("path_lengths"),
        F.sum(F.octet_length("host") + F.octet_length("path") + _BYTES_PER_RULE).alias(
            "n_bytes"
        ),
    ).first()

    hashed_rules = _hash_rules(valid_rules, prefix_bytes)
    if (rule_stats.n_bytes or 0) <= MAX_BROADCAST_BYTES:
        hashed_rules = F.broadcast(hashed_rules)
    distinct_urls = parsed_pages.select("host", "path").distinct()
    best_matches = (
        _explode_url_expressions(
            distinct_urls, rule_stats.host_depths, rule_stats.path_lengths
        )
        .withColumn("prefix", _hash_prefix(F.col("digest"), prefix_bytes))
        .join(hashed_rules, "prefix")
        # Use a range predicate, since Spark would add the full digests to the join key for `==`.
        .filter(F.col("digest").between(F.col("rule_digest"), F.col("rule_digest")))
        .groupBy("host", "path")
        .agg(F.max("ranked").alias("winner"))
        .select(F.struct("host", "path").alias("key"), "winner.rule", "winner.verdict")
    )
    pages_with_verdicts = left_join_on_key(
        parsed_pages, F.struct("host", "path"), best_matches
    )
    return pages_with_verdicts.withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    rule = F.concat("host", "path")
    digest = _url_digest("host", "path")
    priority = F.struct(
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    prefix = _hash_prefix(digest, prefix_bytes).alias("prefix")
    return rules.distinct().select(
        prefix, digest.alias("rule_digest"), priority.alias("ranked")
    )


def _explode_url_expressions(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    depths, lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in (host_depths, path_lengths)
    )
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    prefixes = F.transform(lengths, lambda length: F.left(F.col("path"), length))
    return (
        urls.withColumn("host_suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("path_prefix", F.explode(F.array_distinct(prefixes)))
        .select(
            "host", "path", _url_digest("host_suffix", "path_prefix").alias("digest")
        )
    )


def _url_digest(host: str, path: str) -> Column:
    # A host never contains `#`, so it is an unambiguous separator.
    return F.sha2(F.concat_ws("#", host, path), 256)


def _hash_prefix(digest: Column, prefix_bytes: int) -> Column:
    return F.conv(F.substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("long")

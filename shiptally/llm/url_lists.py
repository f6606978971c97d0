"""Filter web captures by the blocklists and allowlists in effect at fetch time.

Domains change ownership, so applying today's list to old captures gives wrong results. Each list is
therefore modeled as a change log of dated entries. An entry is valid until it expires or is
superseded by the next entry for the same list and pattern, and an as-of join finds the entries that
were valid at each fetch time. No Python runs on the executors.

A pattern is a domain, which also matches its subdomains, with an optional path, which also matches
its subpaths. The most specific valid entry takes precedence: longest domain, then longest path.

A capture with no parseable host or no fetch time matches nothing and is kept. An entry is ignored
if it lacks a parseable pattern, a known action or a date; a null list name defaults to "". Validity
intervals include their start and exclude their end. Ties are resolved in the order `block`,
`allow`, `remove`. Duplicate captures get the same result, and duplicate entries count once. Extra
columns are ignored, but `drop_blocked` preserves them. Empty entries block nothing, and empty
captures produce no rows. Long URLs are not truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
)

from shiptally.operators.asof import as_of_join
from shiptally.operators.frames import prepare_for_skew_join
from shiptally.sources.scratch import materialize

# Ordered from lowest to highest precedence.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and user info, host (group 1), optional port, path (group 2).
URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*+\]|[^\s/?#:]*+)(?::[0-9]*+)?([^\s?#]*+)"
)


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture (page_id, url, fetched_at) with a `kept` flag and its deciding entry.

    `entries` has list_name, pattern, action (block, allow or remove), listed_at and expires_at.
    The output's list_name, pattern, action, valid_from and valid_to are null if no entry applies.
    """
    keyed_df = captures.select(
        "page_id", "url", "fetched_at", _visit_key().alias("visit")
    )
    return keyed_df.join(
        _find_deciding_entries(captures, entries), "visit", "left"
    ).selectExpr(
        "page_id",
        "url",
        "fetched_at",
        "NOT entry.action <=> 'block' AS kept",
        "entry.*",
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that `evaluate_captures` marks as kept, preserving all columns."""
    blocked_df = _find_deciding_entries(captures, entries).filter(
        "entry.action = 'block'"
    )
    keyed_df = captures.select(struct("*").alias("row"), _visit_key().alias("visit"))
    return keyed_df.join(blocked_df, "visit", "left_anti").select("row.*")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the `action` history of each `rule` (list_name, domain, path).

    Each row covers [`valid_from`, `valid_to`). A rule's intervals never overlap, and the last one
    may be open-ended.
    """
    domain, path = _split_host_and_path(regexp_replace("pattern", r"^\s*\*\.", ""))
    list_name = coalesce("list_name", lit("")).alias("list_name")
    parsed_df = entries.select(
        struct(list_name, domain.alias("domain"), path.alias("path")).alias("rule"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        array_position(array(*map(lit, ACTIONS)), lower("action")).alias("strength"),
        lower("action").alias("action"),
        col("expires_at").cast("timestamp").alias("expires_at"),
    ).filter("size(rule.domain) > 0 AND strength > 0 AND valid_from IS NOT NULL")
    top_entry = F.max(struct("strength", isnull("expires_at"), "expires_at", "action"))
    changes_df = materialize(
        parsed_df.groupBy("rule", "valid_from")
        .agg(top_entry.alias("entry"))
        .select("rule", "valid_from", "entry.action", "entry.expires_at")
    )
    change_times_df = changes_df.select("rule", "valid_from")
    return (
        as_of_join(
            changes_df, change_times_df, "rule", "valid_from", forward=True, strict=True
        )
        .selectExpr(
            "rule",
            "action",
            "valid_from",
            "least(match.valid_from, expires_at) AS valid_to",
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def _find_deciding_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the highest-precedence valid `entry` for each `visit` that has one."""
    intervals_df = materialize(build_validity_intervals(entries))
    matched_df = materialize(
        _match_rules(captures, intervals_df.select("rule").distinct())
    )
    interval_starts_df = intervals_df.withColumnRenamed("valid_from", "at")
    valid_df = as_of_join(matched_df, interval_starts_df, "rule", "at").filter(
        "match IS NOT NULL AND (match.valid_to IS NULL OR at < match.valid_to)"
    )
    entry = struct(
        "rule.list_name",
        concat_ws("/", concat_ws(".", "rule.domain"), "rule.path").alias("pattern"),
        "match.action",
        col("match.at").alias("valid_from"),
        "match.valid_to",
    )
    precedence = expr(
        "struct(size(rule.domain), size(rule.path), match.action = 'block', rule.list_name)"
    )
    return prepare_for_skew_join(
        valid_df.groupBy("visit").agg(max_by(entry, precedence).alias("entry"))
    )


def _match_rules(captures: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Pair each distinct `visit` with every `rule` that matches its URL, regardless of time.

    Both joins are equi-joins. The first finds the listed domain suffixes of each host and their
    path depths, so URL prefixes are generated once per depth rather than once per pattern.
    """
    depths_df = rules_df.selectExpr(
        "rule.domain", "size(rule.path) AS depth"
    ).distinct()
    max_labels = depths_df.agg(F.max(size("domain"))).first()[0] or 1
    labels, segments = _split_host_and_path(col("url"))
    return (
        captures.select(
            _visit_key().alias("visit"),
            labels.alias("labels"),
            segments.alias("segments"),
        )
        .filter("size(labels) > 0 AND visit.at IS NOT NULL")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_labels}))) AS last"
        )
        .selectExpr("visit", "segments", "slice(labels, -last, last) AS domain")
        .join(prepare_for_skew_join(depths_df), "domain")
        .filter("depth <= size(segments)")
        .selectExpr("visit", "domain", "slice(segments, 1, depth) AS path")
        .join(rules_df.select("rule", "rule.domain", "rule.path"), ["domain", "path"])
        .select("visit", "rule", "visit.at")
        .distinct()
    )


def _visit_key() -> Column:
    return struct(
        col("url").alias("url"), col("fetched_at").cast("timestamp").alias("at")
    )


def _split_host_and_path(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments, dropping empty elements."""
    host = lower(regexp_extract(url, URL_PATTERN, 1))
    path = regexp_extract(url, URL_PATTERN, 2)
    return array_remove(split(host, r"\."), ""), array_remove(split(path, "/"), "")

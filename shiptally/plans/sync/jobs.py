"""Jobs over connector output: `sync_lines` for code hosts, `connector_lines` for other sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    when,
)

from shiptally.functions.text import FilterValue, matches_filter, is_filter_set
from shiptally.functions.times import MICROS_PER_DAY, from_epoch_ms, micros_between
from shiptally.operators.frames import diff_tagged_rows, semi_join_on_key, union_all
from shiptally.plans.sync import catalog, ci_runs, code_host, pager, tracker
from shiptally.plans.sync.catalog import CATALOG, StreamKind
from shiptally.plans.sync.conversion import (
    Conversion,
    read_converted_records,
    sync_and_convert,
)
from shiptally.plans.sync.modes import RUN_KEY, build_run_report, sync_streams
from shiptally.plans.sync.records import (
    prefilter_lines,
    parse_envelopes,
    read_records_of_kind,
)
from shiptally.sources import Export, Store, open_store
from shiptally.sources.scratch import materialize, new_scratch_path

UNRESOLVED_REPOSITORIES = "unplaced_repositories"

# Columns that `sync_convert_all_sources` returns for each model, in addition to id and origin.
OUTPUT_COLUMNS_BY_MODEL = {
    "vcs_Label": ["name"],
    "vcs_Organization": [],
    "vcs_Repository": [
        "organization_id AS parent_id",
        "name",
        "updated_at AS changed_at",
    ],
    "vcs_Branch": ["repository_id AS parent_id", "name"],
    "vcs_Commit": [
        "repository_id AS parent_id",
        "message AS name",
        "created_at AS changed_at",
    ],
    "vcs_PullRequest": [
        "repository_id AS parent_id",
        "title AS name",
        "state.detail AS state_detail",
        "updated_at AS changed_at",
    ],
}


def sync_route_records(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Write raw lines partitioned by stream, and count them by origin, outcome and stream.

    `landing_dir` must not exist yet. Corrupt and invalid lines go unchanged to `route=quarantine`,
    and control messages to `route=control`. Stream names that are unsafe in a path are hashed.
    """
    envelopes = parse_envelopes(_lines(spark, data_dir)).drop("data")
    route_expr = r"""CASE WHEN outcome = 'control' THEN 'control'
                     WHEN outcome != 'record' THEN 'quarantine'
                     WHEN stream RLIKE r'^[\w.-]{1,200}\z' THEN stream
                     ELSE sha2(stream, 256) END AS route"""
    landing_dir = landing_dir or new_scratch_path(spark, "landing")
    # Rebalance so that a small stream is written as one file and AQE can split a large one.
    rebalanced = envelopes.selectExpr("*", route_expr).hint("rebalance", "route")
    rebalanced.write.partitionBy("route").parquet(landing_dir)
    return (
        spark.read.schema(envelopes.schema)
        .parquet(landing_dir)
        .groupBy("origin", "outcome", "stream", "kind")
        .agg(
            count("*").alias("lines"),
            from_epoch_ms(F.max("emitted_at")).alias("last_emitted_at"),
        )
    )


def sync_all_streams(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    kinds: Sequence[StreamKind] = CATALOG,
) -> DataFrame:
    """Load each stream using the sync mode of its kind, skipping kinds not in the catalog.

    Returns one row per stream and run, with the received and accepted record counts and the row
    count and cursor after the run.
    """
    store = open_store(spark, store_dir)
    sync_streams(store, _lines(spark, data_dir), kinds)
    return build_run_report(store, kinds)


def sync_overwrite_branches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync branches in overwrite mode. A run with no records for a stream leaves it unchanged."""
    branches = _sync_stream_kind(spark, data_dir, store_dir, catalog.BRANCHES)
    return branches.select("line_id", *RUN_KEY, *catalog.BRANCHES.fields)


def sync_dedup_pull_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync pull requests past the saved cursor and deduplicate to the latest record per id."""
    pull_requests = _sync_stream_kind(spark, data_dir, store_dir, catalog.PULL_REQUESTS)
    return pull_requests.select(
        "stream", "id", "updated_at", "repository", "title", "state", "line_id"
    )


def sync_append_commits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync commits by appending every record past the saved cursor, including duplicates."""
    commits = _sync_stream_kind(spark, data_dir, store_dir, catalog.COMMITS)
    return commits.select("line_id", *RUN_KEY, *catalog.COMMITS.fields)


def sync_snapshot_repositories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync repositories, keeping the latest version of each id even if later runs omit it."""
    repositories = _sync_stream_kind(spark, data_dir, store_dir, catalog.REPOSITORIES)
    return repositories.select("stream", "id", "name", "modified_at", "last_seen_at")


def sync_collaborators_to_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync collaborators and upsert a code-host user for each login in the latest snapshots."""
    store = open_store(spark, store_dir)
    sync_and_convert(store, _lines(spark, data_dir), [code_host.USERS])
    return store["vcs_User"].selectExpr(
        "id",
        "uid",
        "source",
        "url",
        "type.category AS type_category",
        "type.detail AS type_detail",
        "origin",
    )


def sync_convert_all_sources(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync every stream and upsert its records into the canonical models via the declared mappings.

    Repository owners are resolved from `sync_repository_owners`, including entries loaded by
    earlier calls. Unresolved repositories get a row without an organization and are listed in
    `unplaced_repositories`. Later calls convert only the records affected by new lines.

    Returns the labels, branches, commits and pull requests that have a source record, plus the
    repositories and their organizations. Each row includes its parent and the record's cursor.
    """
    store = _convert_code_host(spark, data_dir, store_dir)
    outputs = {
        model: store[model].selectExpr(f"'{model}' AS model", "id", *columns, "origin")
        for model, columns in OUTPUT_COLUMNS_BY_MODEL.items()
    }
    owner_ids = outputs["vcs_Repository"].selectExpr("parent_id AS id")
    outputs["vcs_Organization"] = semi_join_on_key(
        outputs["vcs_Organization"], owner_ids, "id"
    )
    outputs["vcs_Commit"] = outputs["vcs_Commit"].filter("origin IS NOT NULL")
    return union_all(outputs.values()).select(
        "model", "id", "parent_id", "name", "state_detail", "changed_at", "origin"
    )


def sync_owned_repositories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the same sync as `sync_convert_all_sources` and report the resolved repository ids.

    Returns each repository record with its canonical id, which is null if no owner is declared.
    """
    return code_host.resolve_repository_ids(
        _convert_code_host(spark, data_dir, store_dir)
    )


def sync_tracker_to_tasks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync an issue tracker into the tasks, epics, sprints and links that the dashboards read.

    Tasks are identified by issue key, and status categories are resolved per connection.
    Returns the tasks, each with its status changelog in chronological order.
    """
    issues = _sync_and_convert(
        spark, data_dir, store_dir, tracker.CONVERSIONS, tracker.TASK_CONVERSION
    )
    return issues.selectExpr(
        "source || '|' || key AS id",
        "summary AS name",
        "issuetype AS type_detail",
        "category AS status_category",
        "status AS status_detail",
        "points",
        "created_at",
        "updated_at",
        "try_element_at(changes, -1).changed_at AS status_changed_at",
        """transform(changes, change -> struct(
            change.category AS category, change.status AS detail, change.changed_at AS changed_at
        )) AS status_changelog""",
        "source || '|' || epic AS epic_id",
        "source || '|' || sprint AS sprint_id",
        "connection AS origin",
    )


def sync_ci_runs_to_builds(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync CI workflows and their runs into builds, with their parents and commit links.

    All attempts of a run map to the same build, and only completed runs have an end time.
    """
    runs = _sync_and_convert(
        spark, data_dir, store_dir, ci_runs.CONVERSIONS, ci_runs.BUILD_CONVERSION
    )
    return runs.selectExpr(
        "concat_ws('|', source, organization, workflow_id, id) AS id",
        "concat_ws('|', source, organization, workflow_id) AS pipeline_id",
        "workflow_name",
        "number",
        "run_attempt",
        "status_category",
        "status_detail",
        "created_at",
        "started_at",
        "ended_at",
        "source || '|' || replace(repository, '/', '|') || '|' || head_sha AS commit_id",
        "connection AS origin",
    )


def sync_pager_to_incidents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync a paging service into incidents, with their events and impacted applications.

    Status is derived from the incident log, so a retriggered incident is reopened. Log entries
    without a matching incident go to `conversion_quarantine`.
    """
    incidents = _sync_and_convert(
        spark, data_dir, store_dir, pager.CONVERSIONS, pager.INCIDENT_CONVERSION
    )
    return incidents.selectExpr(
        "source || '|' || id AS id",
        "title",
        "service AS application_id",
        "priority AS priority_detail",
        "status_category",
        "created_at",
        "acknowledged_at",
        "resolved_at",
        "coalesce(entries, 0) AS events",
        "connection AS origin",
    )


def sync_scope_and_cutoff(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    organizations: FilterValue = None,
    repositories: FilterValue = None,
    excluded_organizations: FilterValue = ("sandbox",),
    excluded_repositories: FilterValue = ("vextrel/attic",),
    cutoff_days: int = 30,
) -> DataFrame:
    """Filter commit records by organization, repository and age.

    Repositories are named `org/repo`, and an empty include list matches everything. Records that
    pass go to `scoped_commits`. Returns record and commit counts by repository and outcome.
    """
    organization = col("org")
    repository = concat_ws("/", "org", "repo")
    in_scope = matches_filter(organization, organizations) & matches_filter(
        repository, repositories
    )
    if is_filter_set(excluded_organizations):
        in_scope &= ~matches_filter(organization, excluded_organizations)
    if is_filter_set(excluded_repositories):
        in_scope &= ~matches_filter(repository, excluded_repositories)
    outcome = (
        when(expr("org IS NULL OR repo IS NULL OR committed_at IS NULL"), "incomplete")
        .when(~in_scope, "out_of_scope")
        .when(
            micros_between("committed_at", "run_started_at")
            > cutoff_days * MICROS_PER_DAY,
            "too_old",
        )
        .otherwise("kept")
    )
    classified = read_records_of_kind(
        _lines(spark, data_dir), catalog.COMMITS
    ).withColumn("outcome", outcome)
    routed = classified.withColumns(
        {
            "table": expr("IF(outcome = 'kept', 'scoped_commits', 'skipped_commits')"),
            "message": expr("IF(outcome = 'kept', message, NULL)"),
        }
    )
    schemas = dict.fromkeys(
        ["scoped_commits", "skipped_commits"], dict(classified.dtypes)
    )
    store = open_store(spark, store_dir)
    with store.commit() as commit:
        commit.replace_split(routed, schemas)
    return (
        store.read_together(schemas, dict(classified.dtypes))
        .groupBy("org", "repo", "outcome")
        .agg(count("*").alias("records"), count_distinct("oid").alias("commits"))
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, kind: StreamKind = catalog.BRANCHES
) -> DataFrame:
    """Diff the last two snapshots of each stream, ignoring row order.

    Returns each distinct record whose count differs between the snapshots, with both counts.
    """
    records = materialize(
        read_records_of_kind(_lines(spark, data_dir), kind).select(
            *RUN_KEY, *kind.fields
        )
    )
    recency_window = Window.partitionBy("stream").orderBy(desc("run_started_at"))
    last_two_runs = (
        records.select(*RUN_KEY)
        .distinct()
        .withColumn("recency", row_number().over(recency_window))
        .filter("recency <= 2")
        .selectExpr(*RUN_KEY, "recency = 1 AS is_new")
    )
    return diff_tagged_rows(records.join(last_two_runs, RUN_KEY).drop("run_started_at"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Export(spark, data_dir).spread("sync_lines")


def _sync_stream_kind(
    spark: SparkSession, data_dir: str, store_dir: str | None, kind: StreamKind
) -> DataFrame:
    store = open_store(spark, store_dir)
    sync_streams(store, prefilter_lines(_lines(spark, data_dir), kind), [kind])
    return store.read(kind.table)


def _convert_code_host(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Store:
    store = open_store(spark, store_dir)
    code_host.upsert_repository_owners(store, Export(spark, data_dir))
    sync_and_convert(store, _lines(spark, data_dir), code_host.CONVERSIONS)
    checkpoint = store.mark(code_host.REPOSITORIES.mark)
    if store.mark(UNRESOLVED_REPOSITORIES) != checkpoint:
        unresolved = code_host.resolve_repository_ids(store).filter(
            "repository_id IS NULL"
        )
        with store.commit() as commit:
            commit.replace(UNRESOLVED_REPOSITORIES, unresolved.drop("repository_id"))
            commit.mark(UNRESOLVED_REPOSITORIES, checkpoint)
    return store


def _sync_and_convert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    conversions: Sequence[Conversion],
    output_conversion: Conversion,
) -> DataFrame:
    """Sync and convert `connector_lines`, and return the records written by `output_conversion`."""
    store = open_store(spark, store_dir)
    sync_and_convert(
        store, Export(spark, data_dir).spread("connector_lines"), conversions
    )
    return read_converted_records(store, output_conversion)

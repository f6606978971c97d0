"""Jobs that ingest `cicd_events`, where each event describes one build or deployment.

Events reference their entities by URIs of the form `source://a/b/c`. For example, a run URI holds
source, organization, workflow and uid; a deployment URI holds source, application, environment and
uid.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiptally.functions.json import enum
from shiptally.functions.uris import split_uri, is_valid_uri
from shiptally.model.spec import ENUM
from shiptally.operators.fanout import FanOut, WriteSpec, build_model_changes
from shiptally.operators.merge import upsert_models
from shiptally.operators.upsert import position
from shiptally.sources import Commit, Export, open_store
from shiptally.sources.journal import filter_new_rows, write_journal


@dataclass(frozen=True)
class EventKind:
    """The required URI columns, optional URI columns and writes for one `kind` of event."""

    kind: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    writes: list[WriteSpec]

    @property
    def models(self) -> list[str]:
        return list(dict.fromkeys(write.model for write in self.writes))

    @property
    def verdict(self) -> str:
        missing_checks = [
            f"WHEN {uri} IS NULL THEN 'missing_{uri}'" for uri in self.required
        ]
        malformed_checks = [
            f"WHEN NOT {is_valid_uri(uri)} THEN 'malformed_{uri}'"
            for uri in self.required + self.optional
        ]
        return f"CASE {' '.join(missing_checks + malformed_checks)} ELSE 'valid' END AS verdict"


def _epoch_ms_to_timestamp(epoch_ms: str) -> str:
    return f"timestamp_micros(try_multiply({epoch_ms}, 1000))"


def _upsert_build(event: FanOut) -> str:
    return event.put(
        "cicd_Build",
        event.key("cicd_Build", *split_uri("run_uri")),
        status=enum("run_status", "run_status_details"),
        started_at=_epoch_ms_to_timestamp("run_start_ms"),
        ended_at=_epoch_ms_to_timestamp("run_end_ms"),
    )


def _build_ci_writes() -> list[WriteSpec]:
    event = FanOut(origin="origin")
    build_id = _upsert_build(event)
    commit_key = event.key("vcs_Commit", *split_uri("commit_uri"))
    commit_id = event.touch("vcs_Commit", **commit_key)

    artifact_event = event.only_if("artifact_uri IS NOT NULL")
    artifact_key = artifact_event.key("cicd_Artifact", *split_uri("artifact_uri"))
    artifact_id = artifact_event.put(
        "cicd_Artifact", artifact_key | {"build_id": build_id}
    )
    artifact_event.link("cicd_ArtifactCommitAssociation", artifact_id, commit_id)

    pull_request_event = event.only_if("pull_request_number IS NOT NULL")
    pull_request_id = pull_request_event.touch(
        "vcs_PullRequest",
        repository_id=commit_key["repository_id"],
        uid="CAST(pull_request_number AS STRING)",
        number="pull_request_number",
    )
    pull_request_event.link("vcs_PullRequestCommit", pull_request_id, commit_id)
    return event.writes


def _build_cd_writes() -> list[WriteSpec]:
    """Build the write specs for CD events.

    A run without a status is only inserted if missing, so values from its CI event are preserved.
    """
    event = FanOut(origin="origin")
    build_id = _upsert_build(
        event.only_if("run_uri IS NOT NULL AND run_status IS NOT NULL")
    )
    event_without_run_status = event.only_if(
        "run_uri IS NOT NULL AND run_status IS NULL"
    )
    event_without_run_status.stub("cicd_Build", *split_uri("run_uri"))

    source, application, env, uid = split_uri("deploy_uri")
    deployment_id = event.put(
        "cicd_Deployment",
        {
            "source": source,
            "uid": uid,
            "build_id": f"IF(run_uri IS NULL, NULL, {build_id})",
        },
        application_id=event.touch(
            "compute_Application", uid=application, name=application
        ),
        env=enum(env),
        status=enum("deploy_status"),
        started_at=_epoch_ms_to_timestamp("deploy_start_ms"),
        ended_at=_epoch_ms_to_timestamp("deploy_end_ms"),
    )
    artifact_id = event.stub("cicd_Artifact", *split_uri("artifact_uri"))
    event.link("cicd_ArtifactDeployment", artifact_id, deployment_id)
    return event.writes


CI = EventKind("CI", ("run_uri", "commit_uri"), ("artifact_uri",), _build_ci_writes())
CD = EventKind("CD", ("deploy_uri", "artifact_uri"), ("run_uri",), _build_cd_writes())


def load_events(commit: Commit, events_df: DataFrame, kind: EventKind) -> None:
    """Upsert new events of the given kind, quarantining those with a missing or malformed URI."""
    journal_name = f"{kind.kind.lower()}_events"
    new_df = filter_new_rows(
        commit.store,
        journal_name,
        events_df.filter(col("kind") == kind.kind),
        "event_id",
    )
    valid_df = write_journal(commit, journal_name, new_df.selectExpr("*", kind.verdict))
    sequenced_df = valid_df.selectExpr("*", position("received_at", "event_id"))
    upsert_models(
        commit,
        kind.models,
        lambda model: build_model_changes(model, [(sequenced_df, kind.writes)]),
    )


def ingest_ci_events(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fan out CI events into builds, commits, artifacts, their parents and their associations.

    Returns each written row with the number of events that reference it, plus the latest status
    for builds.
    """
    return _ingest(spark, data_dir, store_dir, CI).selectExpr(
        "table AS model",
        "id",
        "status.category AS status",
        "_writes AS events",
        "refreshed_at",
    )


def ingest_cd_events(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fan out CD events into deployments, applications, artifacts, builds and their associations.

    Returns each written row with the number of events that reference it, plus the latest
    environment, status and start time for deployments.
    """
    deployment_columns = {
        "env": "env.category",
        "status": "status.category",
        "started_at": "started_at",
    }
    return _ingest(spark, data_dir, store_dir, CD).selectExpr(
        "table AS model",
        "id",
        *(
            f"IF(table = 'cicd_Deployment', {sql}, NULL) AS {name}"
            for name, sql in deployment_columns.items()
        ),
        "_writes AS events",
        "refreshed_at",
    )


def _ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None, kind: EventKind
) -> DataFrame:
    store = open_store(spark, store_dir)
    with store.commit() as commit:
        load_events(commit, Export(spark, data_dir).table("cicd_events"), kind)
    columns = {"id": "string", "env": ENUM, "status": ENUM, "_writes": "bigint"}
    timestamp_columns = {"started_at": "timestamp", "refreshed_at": "timestamp"}
    return store.read_together(kind.models, columns | timestamp_columns).filter(
        "_writes > 0"
    )

"""The layout of an export: five raw feeds and nine stored tables, one Parquet path each."""

from datetime import datetime, timezone

from shiptally.model.spec import CHANGELOG, ENUM, TEXT, TIME

# An export does not record its snapshot time. Jobs use this default unless they are given `as_of`.
DEFAULT_AS_OF = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)


def _build_schema(column_names: str, **types: str) -> dict[str, str]:
    """Build an ordered schema. Types default to timestamp for `*_at` columns, otherwise string."""
    return {
        name: types.get(name, TIME if name.endswith("_at") else TEXT)
        for name in column_names.split()
    }


def _stored(column_names: str, **types: str) -> dict[str, str]:
    return _build_schema(f"{column_names} origin refreshed_at", **types)


_POSTS_SCHEMA = _build_schema("post_id received_at endpoint body", post_id="bigint")
_LINES_SCHEMA = _build_schema("line_id origin run_started_at line", line_id="bigint")

# The first column of each feed is its key; rows with the same key are duplicates.
FEED_SCHEMAS = {
    "api_posts": _POSTS_SCHEMA,
    "cicd_events": _build_schema(
        "event_id received_at kind origin run_uri commit_uri pull_request_number artifact_uri "
        "run_status run_status_details run_start_ms run_end_ms "
        "deploy_uri deploy_status deploy_start_ms deploy_end_ms",
        event_id="bigint",
        pull_request_number="int",
        run_start_ms="bigint",
        run_end_ms="bigint",
        deploy_start_ms="bigint",
        deploy_end_ms="bigint",
    ),
    "sync_lines": _LINES_SCHEMA,
    "delete_posts": _POSTS_SCHEMA,
    "connector_lines": _LINES_SCHEMA,
}

STORED_TABLE_SCHEMAS = {
    "entities": _stored(
        "id model uid source parent_id name description status started_at ended_at attributes",
        status=ENUM,
    ),
    "entity_links": _stored(
        "model from_id to_id assigned_at blocking", blocking="boolean"
    ),
    "cicd_builds": _stored(
        "id uid pipeline_id name number run_attempt created_at started_at ended_at status steps",
        number="int",
        run_attempt="int",
        status=ENUM,
        steps="array<struct<uid:string,name:string,status_category:string>>",
    ),
    "cicd_deployments": _stored(
        "id uid source application_id build_id env status started_at ended_at",
        env=ENUM,
        status=ENUM,
    ),
    "ims_incidents": _stored(
        "id uid source title severity priority status created_at acknowledged_at resolved_at",
        severity=ENUM,
        priority=ENUM,
        status=ENUM,
    ),
    "tms_tasks": _stored(
        "id uid source name description url type priority status points created_at updated_at "
        "status_changed_at status_changelog parent_id creator_id epic_id sprint_id",
        type=ENUM,
        status=ENUM,
        points="float",
        status_changelog=CHANGELOG,
    ),
    "vcs_pull_requests": _stored(
        "id uid repository_id number title state created_at updated_at merged_at diff_stats "
        "author_id merge_commit_id reviews",
        number="int",
        state=ENUM,
        reviews="array<struct<uid:string,reviewer_id:string,state_category:string,"
        "submitted_at:timestamp>>",
    ),
    "vcs_commits": _stored("id uid repository_id message created_at author_id"),
    "qa_test_executions": _stored(
        "id uid source build_id started_at ended_at status result_stats device_info results",
        status=ENUM,
        results="array<struct<test_case_id:string,status_category:string>>",
    ),
}

# Maps repository-level records to their organization and repository, which the records omit.
REPOSITORY_OWNERS_SCHEMA = _build_schema(
    "record_id stream organization repository", record_id="bigint"
)

SCHEMAS = (
    FEED_SCHEMAS
    | STORED_TABLE_SCHEMAS
    | {"sync_repository_owners": REPOSITORY_OWNERS_SCHEMA}
)

# The models in each stored table, with their column renames (export name to model name).
MODELS_BY_TABLE = {
    "entities": {
        "vcs_Organization": {},
        "vcs_Repository": {"parent_id": "organization_id"},
        "vcs_User": {},
        "cicd_Organization": {},
        "cicd_Pipeline": {"parent_id": "organization_id"},
        "cicd_Repository": {"parent_id": "organization_id"},
        "cicd_Artifact": {"parent_id": "repository_id"},
        "compute_Application": {},
        "tms_User": {},
        "tms_Project": {},
        "tms_TaskBoard": {},
        "tms_Epic": {"parent_id": "project_id"},
        "tms_Sprint": {"status": "state"},
        "tms_Release": {"ended_at": "released_at"},
        "qa_TestCase": {},
        "qa_CodeQuality": {"parent_id": "repository_id"},
    },
    "entity_links": {
        "tms_TaskAssignment": {"from_id": "task_id", "to_id": "assignee_id"},
        "tms_TaskProjectRelationship": {"from_id": "task_id", "to_id": "project_id"},
        "tms_TaskBoardRelationship": {"from_id": "task_id", "to_id": "board_id"},
        "tms_TaskReleaseRelationship": {"from_id": "task_id", "to_id": "release_id"},
        "tms_TaskDependency": {
            "from_id": "dependent_task_id",
            "to_id": "fulfilling_task_id",
        },
        "cicd_ArtifactCommitAssociation": {
            "from_id": "artifact_id",
            "to_id": "commit_id",
        },
        "cicd_ArtifactDeployment": {"from_id": "artifact_id", "to_id": "deployment_id"},
        "ims_IncidentApplicationImpact": {
            "from_id": "incident_id",
            "to_id": "application_id",
        },
        "qa_TestExecutionCommitAssociation": {
            "from_id": "test_execution_id",
            "to_id": "commit_id",
        },
    },
    "cicd_builds": {"cicd_Build": {}},
    "cicd_deployments": {"cicd_Deployment": {}},
    "ims_incidents": {"ims_Incident": {}},
    "tms_tasks": {"tms_Task": {}},
    "vcs_pull_requests": {"vcs_PullRequest": {}},
    "vcs_commits": {"vcs_Commit": {}},
    "qa_test_executions": {"qa_TestExecution": {}},
}

# Tables shared by several models, with `model` as the discriminator column. Rows of a model that
# is not listed above are preserved as exported, in the fallback table named here.
SHARED_TABLES = {"entities": "other_entities", "entity_links": "other_links"}

EXPORT_TABLE_BY_MODEL = {
    model: table for table, models in MODELS_BY_TABLE.items() for model in models
} | {fallback_table: table for table, fallback_table in SHARED_TABLES.items()}


def to_ddl(schema: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())

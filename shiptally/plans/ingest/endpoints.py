"""Write endpoint definitions: the variables each accepts and the rows a post to it writes.

Each endpoint is defined by one function. Reading a variable from `post` also declares it, which
keeps validation and loading in sync. `put` upserts a row, overwriting the columns passed as keyword
arguments, while `touch` and `stub` only insert a row if it is missing. A stub created with
`origin=NO_ORIGIN` has no origin, so it is retained when the sender's origin is deleted.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from shiptally.functions import json
from shiptally.functions.keys import entity_key
from shiptally.model import MODELS
from shiptally.model.spec import ENUM
from shiptally.operators.fanout import FanOut

NO_ORIGIN = "NULL"
DELETE_PREFIX = "delete_"


@dataclass(frozen=True)
class Variable:
    name: str
    type: str
    required: bool

    @property
    def is_text(self) -> bool:
        return self.type in ("string", "timestamp")


class Endpoint(FanOut):
    """The variables and writes of one endpoint. A `?` suffix marks a variable as optional."""

    def __init__(self, name: str):
        self.variables: dict[str, Variable] = {}
        super().__init__(origin=self.text("data_origin?"), when=f"endpoint = '{name}'")

    def require_origin(self) -> None:
        self.text("data_origin")

    def text(self, name: str) -> str:
        """Declare a string variable and return SQL that reads it from a validated post.

        The other accessors work the same way.
        """
        return self._declare(name, "string")

    def texts(self, prefix: str, suffixes: str) -> list[str]:
        return [self.text(f"{prefix}_{suffix}") for suffix in suffixes.split()]

    def typed(self, name: str, sql_type: str) -> str:
        return f"try_cast({self._declare(name, sql_type)} AS {sql_type})"

    def time(self, name: str) -> str:
        return self.typed(name, "timestamp")

    def json(self, name: str) -> str:
        return self._declare(name, "json")

    def enum(self, name: str) -> str:
        return json.as_enum(self.json(name))

    def _declare(self, name: str, json_type: str) -> str:
        variable = Variable(
            name.removesuffix("?"), json_type, required=not name.endswith("?")
        )
        self.variables[variable.name] = variable
        return f"{'texts' if variable.is_text else 'variants'}['{variable.name}']"


ENDPOINTS: dict[str, Endpoint] = {}


def endpoint(declare: Callable[[Endpoint], None]) -> Callable[[Endpoint], None]:
    ENDPOINTS[declare.__name__] = Endpoint(declare.__name__)
    declare(ENDPOINTS[declare.__name__])
    return declare


def declare_run_path(post: Endpoint) -> list[str]:
    return post.texts("data_run", "source organization pipeline id")


def declare_artifact_path(post: Endpoint) -> list[str]:
    return post.texts("data_artifact", "source organization repository id")


def declare_commit_path(post: Endpoint) -> list[str]:
    return post.texts("data_commit", "source organization repository sha")


def declare_deploy_path(post: Endpoint) -> list[str]:
    return post.texts("data_deploy", "source id")


@endpoint
def cicd_organization(post: Endpoint) -> None:
    path = post.texts("data_artifact", "source? organization")
    post.put("cicd_Organization", post.key("cicd_Organization", *path))


@endpoint
def cicd_organization_from_run(post: Endpoint) -> None:
    path = post.texts("data_run", "source? organization")
    post.put("cicd_Organization", post.key("cicd_Organization", *path))


@endpoint
def cicd_pipeline(post: Endpoint) -> None:
    path = post.texts("data_run", "source? organization? pipeline")
    post.put("cicd_Pipeline", post.key("cicd_Pipeline", *path))


@endpoint
def cicd_repository(post: Endpoint) -> None:
    path = post.texts("data_artifact", "source organization repository")
    post.put("cicd_Repository", post.key("cicd_Repository", *path))


@endpoint
def cicd_build(post: Endpoint, **times: str) -> None:
    build_key = post.key("cicd_Build", *declare_run_path(post))
    post.put("cicd_Build", build_key, status=post.enum("run_status"), **times)


@endpoint
def cicd_build_with_start_end(post: Endpoint) -> None:
    cicd_build(
        post, started_at=post.time("run_start_time"), ended_at=post.time("run_end_time")
    )


@endpoint
def cicd_artifact(post: Endpoint, **on_creation: str) -> None:
    post.put(
        "cicd_Artifact",
        post.key("cicd_Artifact", *declare_artifact_path(post)) | on_creation,
    )


@endpoint
def cicd_artifact_with_build(post: Endpoint) -> None:
    cicd_artifact(
        post,
        build_id=post.stub("cicd_Build", *declare_run_path(post), origin=NO_ORIGIN),
    )


@endpoint
def cicd_artifact_commit_association(post: Endpoint) -> None:
    artifact_id = post.stub("cicd_Artifact", *declare_artifact_path(post))
    commit_id = post.stub("vcs_Commit", *declare_commit_path(post), origin=NO_ORIGIN)
    post.link("cicd_ArtifactCommitAssociation", artifact_id, commit_id)


@endpoint
def cicd_artifact_deployment(post: Endpoint) -> None:
    artifact_id = post.stub("cicd_Artifact", *declare_artifact_path(post))
    post.link(
        "cicd_ArtifactDeployment",
        artifact_id,
        post.stub("cicd_Deployment", *declare_deploy_path(post)),
    )


@endpoint
def cicd_deployment(post: Endpoint, **on_creation: str) -> None:
    post.put(
        "cicd_Deployment",
        post.key("cicd_Deployment", *declare_deploy_path(post)) | on_creation,
        application_id=post.text("compute_Application"),
        status=post.enum("status"),
        env=post.enum("env"),
        started_at=post.time("deploy_start_time"),
        ended_at=post.time("deploy_end_time"),
    )


@endpoint
def cicd_deployment_with_build(post: Endpoint) -> None:
    cicd_deployment(post, build_id=post.stub("cicd_Build", *declare_run_path(post)))


@endpoint
def compute_application(post: Endpoint) -> None:
    key = {"uid": post.text("uid")}
    post.put(
        "compute_Application",
        key,
        name=post.text("name"),
        platform=post.text("platform"),
    )


@endpoint
def ims_incident_application_impact(post: Endpoint) -> None:
    incident_id = post.touch(
        "ims_Incident",
        source="NULL",
        uid=post.text("data_incident_id"),
        status=post.enum("data_incident_status"),
        severity=post.enum("data_incident_severity"),
        created_at=post.time("data_created_at"),
        resolved_at=post.time("data_resolved_at"),
    )
    post.link(
        "ims_IncidentApplicationImpact", incident_id, post.text("compute_Application")
    )


def changelog(post: Endpoint) -> str:
    """Return SQL that casts a task's status changelog to a typed array of the same length.

    The result is null if the posted value is not an array.
    """
    raw_changelog = post.json("data_task_status_changelog")
    entries_sql = f"try_cast({raw_changelog} AS ARRAY<STRUCT<status: {ENUM}, changedAt: VARIANT>>)"
    entry_sql = f"struct(entry.status AS status, {json.as_bigint('entry.changedAt')} AS changed_at)"
    return f"transform({entries_sql}, entry -> {entry_sql})"


@endpoint
def tms_task(post: Endpoint) -> None:
    post.put(
        "tms_Task",
        post.key("tms_Task", *post.texts("data_task", "source id")),
        type=post.enum("data_task_type"),
        status=post.enum("data_task_status"),
        points=post.typed("data_task_points", "double"),
        priority=post.text("data_task_priority"),
        created_at=post.time("data_task_created_at"),
        updated_at=post.time("data_task_updated_at"),
        status_changelog=changelog(post),
    )


@endpoint
def vcs_pull_request(post: Endpoint) -> None:
    path = post.texts("data_pull_request", "source organization repository id")
    key = post.key("vcs_PullRequest", *path)
    lines_added = post.typed("data_pull_request_lines_added?", "int")
    lines_deleted = post.typed("data_pull_request_lines_deleted?", "int")
    on_creation = {
        "author_id": post.stub(
            "vcs_User", path[0], post.text("data_pull_request_author")
        ),
        "merge_commit_id": post.touch(
            "vcs_Commit",
            repository_id=key["repository_id"],
            uid=post.text("data_merge_commit_sha"),
        ),
        "diff_stats": f"to_json(struct({lines_added} AS linesAdded, {lines_deleted} AS linesDeleted))",
    }
    post.put(
        "vcs_PullRequest",
        key | on_creation,
        state=post.enum("data_pull_request_state"),
        created_at=post.time("data_pull_request_create_time"),
        merged_at=post.time("data_pull_request_merge_time"),
    )


@endpoint
def vcs_pull_request_review(post: Endpoint) -> None:
    repository_path = post.texts("data_review", "source organization repository")
    path = [
        *repository_path,
        post.text("data_pull_request_id"),
        post.text("data_review_id"),
    ]
    post.put(
        "vcs_PullRequestReview",
        post.key("vcs_PullRequestReview", *path),
        state=post.enum("data_review_state"),
        submitted_at=post.time("data_review_submitted_at"),
    )


@endpoint
def vcs_pull_request_commit(post: Endpoint) -> None:
    post.require_origin()
    commit_key = post.key("vcs_Commit", *declare_commit_path(post))
    pull_request_id = post.touch(
        "vcs_PullRequest",
        repository_id=commit_key["repository_id"],
        uid=post.text("data_pull_request_uid"),
        number=post.typed("data_pull_request_number", "int"),
    )
    commit_id = post.touch("vcs_Commit", **commit_key, origin=NO_ORIGIN)
    post.link("vcs_PullRequestCommit", pull_request_id, commit_id)


def declare_seat_key(post: Endpoint) -> dict[str, str]:
    user_path = post.texts("data_user", "source uid")
    org_path = post.texts("data_org", "source uid")
    return {
        "user_id": post.stub("vcs_User", *user_path, origin=NO_ORIGIN),
        "organization_id": post.stub("vcs_Organization", *org_path, origin=NO_ORIGIN),
        "tool": json.to_canonical_json(post.json("data_tool")),
    }


@endpoint
def vcs_user_tool(post: Endpoint) -> None:
    post.put(
        "vcs_UserTool",
        declare_seat_key(post),
        inactive=post.typed("data_inactive", "boolean"),
        started_at=post.time("data_started_at"),
        ended_at=post.time("data_ended_at?"),
    )


@endpoint
def vcs_user_tool_usage(post: Endpoint) -> None:
    """Upsert a tool usage record.

    Posts cannot supply the branch, repository, file or characters added, so any values set by
    another writer are overwritten with null.
    """
    user_tool_id = post.touch(
        "vcs_UserTool", **declare_seat_key(post), origin=NO_ORIGIN
    )
    post.put(
        "vcs_UserToolUsage",
        {"user_tool_id": user_tool_id, "used_at": post.time("data_used_at")},
        recorded_at=post.time("data_recorded_at?"),
        **dict.fromkeys(
            ["branch_id", "repository_id", "file_id", "characters_added"], "NULL"
        ),
    )


@endpoint
def metrics_definition(post: Endpoint) -> None:
    uid, name = post.texts("data", "uid name")
    on_creation = {
        "uid": uid,
        "name": name,
        "value_type": post.enum("data_value_type?"),
    }
    post.put("metrics_Definition", on_creation)


@endpoint
def metrics_tag(post: Endpoint) -> None:
    uid, key, value = post.texts("data", "uid key value")
    post.put("metrics_Tag", {"uid": uid}, key=key, value=value)


@endpoint
def metrics_value(post: Endpoint) -> None:
    definition_uid, uid, value = post.texts("data", "definition uid value")
    definition_id = post.touch(
        "metrics_Definition", uid=definition_uid, origin=NO_ORIGIN
    )
    key = {"definition_id": definition_id, "uid": uid}
    post.put(
        "metrics_Value", key, value=value, computed_at=post.time("data_computedAt")
    )


@endpoint
def metrics_value_tag(post: Endpoint) -> None:
    definition_uid, uid = post.texts("data_value", "definition_uid uid")
    key = {"definition_id": entity_key(definition_uid), "uid": uid}
    value_id = post.touch("metrics_Value", **key, origin=NO_ORIGIN)
    tag_id = post.touch("metrics_Tag", uid=post.text("data_tag_id"), origin=NO_ORIGIN)
    post.link("metrics_ValueTag", value_id, tag_id)


@endpoint
def survey_survey(post: Endpoint) -> None:
    post.put(
        "survey_Survey",
        post.key("survey_Survey", *post.texts("data", "uid source")),
        name=post.text("data_name?"),
        type=json.enum(*post.texts("data_type", "category? detail?")),
    )


@endpoint
def survey_question(post: Endpoint) -> None:
    post.require_origin()
    post.put(
        "survey_Question",
        post.key("survey_Question", *post.texts("data", "uid source")),
        question=post.text("data_question?"),
        response_type=json.enum(*post.texts("data_response", "category? detail?")),
        question_category=json.enum(*post.texts("data_question", "category? detail?")),
    )


def declare_survey_question_key(post: Endpoint, suffixes: str) -> dict[str, str]:
    survey_path = post.texts("data_survey", suffixes)
    question_path = post.texts("data_question", suffixes)
    return {
        "survey_id": post.stub("survey_Survey", *survey_path, origin=NO_ORIGIN),
        "question_id": post.stub("survey_Question", *question_path, origin=NO_ORIGIN),
    }


@endpoint
def survey_survey_question_association(post: Endpoint) -> None:
    post.require_origin()
    post.put(
        "survey_SurveyQuestionAssociation",
        declare_survey_question_key(post, "uid source"),
    )


@endpoint
def survey_question_response(post: Endpoint) -> None:
    post.require_origin()
    key = declare_survey_question_key(post, "uid? source?")
    survey_question_id = post.touch(
        "survey_SurveyQuestionAssociation", **key, origin=NO_ORIGIN
    )
    on_creation = {
        "uid": post.text("data_uid"),
        "survey_question_id": survey_question_id,
        "response": post.text("data_response?"),
        "submitted_at": post.time("data_submitted_at?"),
    }
    post.put("survey_QuestionResponse", on_creation)


def get_delete_endpoint(model: str) -> str:
    """Return a model's delete-by-origin endpoint name, e.g. `delete_tms_task` for `tms_Task`."""
    namespace, name = model.split("_")
    snake_case_suffix = "".join(
        f"_{char.lower()}" if char.isupper() else char for char in name
    )
    return f"{DELETE_PREFIX}{namespace}{snake_case_suffix}"


def get_endpoints_for_models(*models: str) -> list[str]:
    return [
        name
        for name, e in ENDPOINTS.items()
        if any(w.model in models for w in e.writes)
    ]


def include_ancestor_models(
    models: Collection[str], endpoints: Collection[str]
) -> list[str]:
    """Return `models` plus all of their ancestors for which `endpoints` write stub rows."""
    written_models = {
        write.model for name in endpoints for write in ENDPOINTS[name].writes
    }
    result = list(models)
    for model in result:
        result += sorted(
            written_models.intersection(MODELS[model].references.values()).difference(
                result
            )
        )
    return result


POSTED_MODELS = tuple(
    dict.fromkeys(w.model for e in ENDPOINTS.values() for w in e.writes)
)

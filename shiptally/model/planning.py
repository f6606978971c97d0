"""Task management models: projects, boards, sprints, releases, epics and tasks."""

from shiptally.model.spec import CHANGELOG, ENUM, JSON, Ref, link, model

MODELS = [
    model("tms_User", "source uid", "email_address name"),
    model("tms_Label", "name"),
    model("tms_Project", "source uid", "name description created_at updated_at"),
    model("tms_TaskBoard", "source uid", "name"),
    model("tms_Release", "source uid", "name description started_at released_at"),
    model(
        "tms_Sprint",
        "source uid",
        "name description started_at ended_at",
        planned_points="double",
        completed_points="double",
        state=ENUM,
    ),
    model(
        "tms_Epic",
        "source uid",
        "name description",
        status=ENUM,
        project_id=Ref("tms_Project"),
    ),
    model(
        "tms_Task",
        "source uid",
        "name description url priority created_at updated_at status_changed_at",
        type=ENUM,
        status=ENUM,
        points="double",
        additional_fields=JSON,
        status_changelog=CHANGELOG,
        parent_id=Ref("tms_Task"),
        creator_id=Ref("tms_User"),
        epic_id=Ref("tms_Epic"),
        sprint_id=Ref("tms_Sprint"),
    ),
    model(
        "tms_TaskAssignment",
        "task_id assignee_id",
        "assigned_at",
        task_id=Ref("tms_Task"),
        assignee_id=Ref("tms_User"),
    ),
    model(
        "tms_TaskDependency",
        "dependent_task_id fulfilling_task_id",
        dependent_task_id=Ref("tms_Task"),
        fulfilling_task_id=Ref("tms_Task"),
        blocking="boolean",
    ),
    link(
        "tms_ProjectReleaseRelationship",
        project_id="tms_Project",
        release_id="tms_Release",
    ),
    link(
        "tms_TaskBoardProjectRelationship",
        board_id="tms_TaskBoard",
        project_id="tms_Project",
    ),
    link("tms_TaskBoardRelationship", task_id="tms_Task", board_id="tms_TaskBoard"),
    link("tms_TaskProjectRelationship", task_id="tms_Task", project_id="tms_Project"),
    link(
        "tms_TaskPullRequestAssociation",
        task_id="tms_Task",
        pull_request_id="vcs_PullRequest",
    ),
    link("tms_TaskReleaseRelationship", task_id="tms_Task", release_id="tms_Release"),
    link("tms_TaskTag", label_id="tms_Label", task_id="tms_Task"),
]

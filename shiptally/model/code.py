"""Version control models: users, repositories, pull requests and developer tools."""

from shiptally.model.spec import ENUM, JSON, Ref, link, model

PEOPLE_MODELS = [
    model("vcs_Organization", "source uid", "name url created_at", type=ENUM),
    model("vcs_Team", "source uid", "name description"),
    model("vcs_User", "source uid", "name email url", type=ENUM),
    model("vcs_UserEmail", "email user_id", user_id=Ref("vcs_User")),
    link("vcs_Membership", organization_id="vcs_Organization", user_id="vcs_User"),
    link("vcs_TeamMembership", team_id="vcs_Team", user_id="vcs_User"),
]

REPOSITORY_MODELS = [
    model(
        "vcs_Repository",
        "organization_id uid",
        "name full_name description language main_branch url created_at updated_at",
        organization_id=Ref("vcs_Organization"),
        private="boolean",
        size="bigint",
    ),
    model(
        "vcs_Branch", "repository_id uid", "name", repository_id=Ref("vcs_Repository")
    ),
    model(
        "vcs_File",
        "uid repository_id",
        "path extension",
        repository_id=Ref("vcs_Repository"),
    ),
    model(
        "vcs_Commit",
        "repository_id uid",
        "sha message url created_at",
        repository_id=Ref("vcs_Repository"),
        author_id=Ref("vcs_User"),
    ),
    model(
        "vcs_Tag",
        "repository_id name",
        "message",
        repository_id=Ref("vcs_Repository"),
        commit_id=Ref("vcs_Commit"),
    ),
    link("vcs_BranchCommitAssociation", commit_id="vcs_Commit", branch_id="vcs_Branch"),
]

PULL_REQUEST_MODELS = [
    model(
        "vcs_PullRequest",
        "repository_id uid",
        "title url created_at updated_at merged_at",
        repository_id=Ref("vcs_Repository"),
        number="int",
        state=ENUM,
        commit_count="int",
        comment_count="int",
        diff_stats=JSON,
        author_id=Ref("vcs_User"),
        merge_commit_id=Ref("vcs_Commit"),
    ),
    model(
        "vcs_PullRequestComment",
        "pull_request_id uid",
        "comment created_at updated_at",
        pull_request_id=Ref("vcs_PullRequest"),
        number="bigint",
        author_id=Ref("vcs_User"),
    ),
    model(
        "vcs_PullRequestReview",
        "pull_request_id uid",
        "url submitted_at",
        pull_request_id=Ref("vcs_PullRequest"),
        number="bigint",
        state=ENUM,
        reviewer_id=Ref("vcs_User"),
    ),
    link(
        "vcs_PullRequestReviewRequest",
        pull_request_id="vcs_PullRequest",
        requested_reviewer_id="vcs_User",
    ),
    link(
        "vcs_PullRequestCommit",
        pull_request_id="vcs_PullRequest",
        commit_id="vcs_Commit",
    ),
    model("vcs_Label", "name"),
    link(
        "vcs_PullRequestLabel", label_id="vcs_Label", pull_request_id="vcs_PullRequest"
    ),
]

TOOL_MODELS = [
    model(
        "vcs_OrganizationTool",
        "organization_id tool",
        organization_id=Ref("vcs_Organization"),
        tool=JSON,
        inactive="boolean",
    ),
    model(
        "vcs_UserTool",
        "user_id organization_id tool",
        "started_at ended_at",
        user_id=Ref("vcs_User"),
        organization_id=Ref("vcs_Organization"),
        tool=JSON,
        inactive="boolean",
    ),
    model(
        "vcs_UserToolUsage",
        "user_tool_id used_at",
        "recorded_at",
        user_tool_id=Ref("vcs_UserTool"),
        branch_id=Ref("vcs_Branch"),
        repository_id=Ref("vcs_Repository"),
        file_id=Ref("vcs_File"),
        characters_added="int",
    ),
]

MODELS = [*PEOPLE_MODELS, *REPOSITORY_MODELS, *PULL_REQUEST_MODELS, *TOOL_MODELS]

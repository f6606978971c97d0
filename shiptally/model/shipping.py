"""CI/CD and operations models: builds, artifacts, deployments, applications and incidents."""

from shiptally.model.spec import ENUM, JSON, Ref, link, model

BUILD_MODELS = [
    model("cicd_Organization", "source uid", "name description url"),
    model(
        "cicd_Pipeline",
        "organization_id uid",
        "name description url",
        organization_id=Ref("cicd_Organization"),
    ),
    model(
        "cicd_Build",
        "pipeline_id uid",
        "name url created_at started_at ended_at",
        pipeline_id=Ref("cicd_Pipeline"),
        number="int",
        run_attempt="int",
        status=ENUM,
    ),
    model(
        "cicd_BuildStep",
        "build_id uid",
        "name command url created_at started_at ended_at",
        build_id=Ref("cicd_Build"),
        type=ENUM,
        status=ENUM,
    ),
    link("cicd_BuildCommitAssociation", build_id="cicd_Build", commit_id="vcs_Commit"),
]

ARTIFACT_MODELS = [
    model(
        "cicd_Repository",
        "organization_id uid",
        "name description url",
        organization_id=Ref("cicd_Organization"),
    ),
    model(
        "cicd_Artifact",
        "repository_id uid",
        "name url artifact_type created_at",
        repository_id=Ref("cicd_Repository"),
        build_id=Ref("cicd_Build"),
        tags=JSON,
    ),
    link(
        "cicd_ArtifactCommitAssociation",
        artifact_id="cicd_Artifact",
        commit_id="vcs_Commit",
    ),
    model(
        "cicd_Release",
        "source uid",
        "name url description created_at released_at",
        draft="boolean",
        author_id=Ref("vcs_User"),
    ),
    link("cicd_ReleaseTagAssociation", release_id="cicd_Release", tag_id="vcs_Tag"),
]

DEPLOYMENT_MODELS = [
    model("compute_Application", "uid", "name platform"),
    link(
        "compute_ApplicationSource",
        application_id="compute_Application",
        repository_id="vcs_Repository",
    ),
    model(
        "cicd_Deployment",
        "source uid",
        "started_at ended_at",
        env=ENUM,
        status=ENUM,
        application_id=Ref("compute_Application"),
        build_id=Ref("cicd_Build"),
    ),
    link(
        "cicd_ArtifactDeployment",
        artifact_id="cicd_Artifact",
        deployment_id="cicd_Deployment",
    ),
    link(
        "cicd_DeploymentChangeset",
        deployment_id="cicd_Deployment",
        commit_id="vcs_Commit",
    ),
    model(
        "cicd_EnvBranchAssociation",
        "repository_id environment",
        environment=JSON,
        repository_id=Ref("vcs_Repository"),
        branch_id=Ref("vcs_Branch"),
    ),
]

INCIDENT_MODELS = [
    model(
        "ims_Incident",
        "source uid",
        "title description url created_at updated_at acknowledged_at resolved_at",
        severity=ENUM,
        priority=ENUM,
        status=ENUM,
    ),
    model(
        "ims_IncidentEvent",
        "incident_id uid",
        "detail created_at",
        incident_id=Ref("ims_Incident"),
        type=ENUM,
    ),
    model("ims_Label", "name"),
    model("ims_Team", "source uid", "name url"),
    model("ims_User", "source uid", "email name"),
    link(
        "ims_IncidentApplicationImpact",
        incident_id="ims_Incident",
        application_id="compute_Application",
    ),
    link("ims_IncidentAssignment", incident_id="ims_Incident", assignee_id="ims_User"),
    link("ims_IncidentTag", incident_id="ims_Incident", label_id="ims_Label"),
    link("ims_IncidentTasks", incident_id="ims_Incident", task_id="tms_Task"),
    link("ims_TeamIncidentAssociation", incident_id="ims_Incident", team_id="ims_Team"),
]

MODELS = [*BUILD_MODELS, *ARTIFACT_MODELS, *DEPLOYMENT_MODELS, *INCIDENT_MODELS]

"""Feedback models: tests, code quality, custom metrics and surveys."""

from shiptally.model.spec import CONDITION, ENUM, JSON, MEASURE, Ref, link, model

QUALITY_MODELS = [
    model(
        "qa_CodeQuality",
        "uid",
        "created_at",
        bugs=MEASURE,
        branch_coverage=MEASURE,
        code_smells=MEASURE,
        complexity=MEASURE,
        coverage=MEASURE,
        duplications=MEASURE,
        duplicated_blocks=MEASURE,
        line_coverage=MEASURE,
        security_hotspots=MEASURE,
        vulnerabilities=MEASURE,
        pull_request_id=Ref("vcs_PullRequest"),
        repository_id=Ref("vcs_Repository"),
    ),
    model(
        "qa_TestSuite",
        "source uid",
        "name description",
        tags=JSON,
        type=ENUM,
        task_id=Ref("tms_Task"),
    ),
    model(
        "qa_TestCase",
        "source uid",
        "name description",
        before=CONDITION,
        after=CONDITION,
        tags=JSON,
        type=ENUM,
        task_id=Ref("tms_Task"),
    ),
    model(
        "qa_TestCaseStep",
        "test_case_id uid",
        "name description data result",
        test_case_id=Ref("qa_TestCase"),
    ),
    link(
        "qa_TestSuiteTestCaseAssociation",
        test_case_id="qa_TestCase",
        test_suite_id="qa_TestSuite",
    ),
    model(
        "qa_TestExecution",
        "source uid",
        "name description started_at ended_at",
        status=ENUM,
        environments=JSON,
        result_stats=JSON,
        device_info=JSON,
        tags=JSON,
        suite_id=Ref("qa_TestSuite"),
        task_id=Ref("tms_Task"),
        build_id=Ref("cicd_Build"),
    ),
    link(
        "qa_TestExecutionCommitAssociation",
        commit_id="vcs_Commit",
        test_execution_id="qa_TestExecution",
    ),
    model(
        "qa_TestCaseResult",
        "test_execution_id uid",
        "description started_at ended_at",
        test_execution_id=Ref("qa_TestExecution"),
        test_case_id=Ref("qa_TestCase"),
        status=ENUM,
    ),
    model(
        "qa_TestCaseStepResult",
        "test_result_id uid",
        test_result_id=Ref("qa_TestCaseResult"),
        test_step_id=Ref("qa_TestCaseStep"),
        status=ENUM,
    ),
    link(
        "tms_TaskTestCaseResultAssociation",
        defect_id="tms_Task",
        test_case_result_id="qa_TestCaseResult",
    ),
]

METRIC_MODELS = [
    model(
        "metrics_Definition",
        "uid",
        "name description url",
        value_type=ENUM,
        value_source=ENUM,
    ),
    model(
        "metrics_Value",
        "definition_id uid",
        "value computed_at",
        definition_id=Ref("metrics_Definition"),
    ),
    model("metrics_Tag", "uid", "key value"),
    link("metrics_ValueTag", value_id="metrics_Value", tag_id="metrics_Tag"),
    link(
        "compute_ApplicationMetric",
        application_id="compute_Application",
        value_id="metrics_Value",
    ),
]

SURVEY_MODELS = [
    model("survey_User", "uid source", "email name"),
    model("survey_Team", "uid source", "name description"),
    model(
        "survey_Survey",
        "uid source",
        "name description started_at ended_at",
        type=ENUM,
        status=ENUM,
        stats=JSON,
        creator_id=Ref("survey_User"),
    ),
    model(
        "survey_Question",
        "uid source",
        "question description",
        question_category=ENUM,
        response_type=ENUM,
    ),
    model(
        "survey_SurveyQuestionAssociation",
        "survey_id question_id",
        survey_id=Ref("survey_Survey"),
        question_id=Ref("survey_Question"),
        order="int",
    ),
    model(
        "survey_QuestionResponse",
        "uid survey_question_id",
        "response submitted_at",
        survey_question_id=Ref("survey_SurveyQuestionAssociation"),
        respondent_id=Ref("survey_User"),
        team_id=Ref("survey_Team"),
    ),
]

MODELS = [*QUALITY_MODELS, *METRIC_MODELS, *SURVEY_MODELS]

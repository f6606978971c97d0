"""Reports on data that arrives only through the write endpoints: custom metrics, surveys, tool usage.

A store holds this data in model tables. An export has only the raw posts, which are read directly
using the same rules as the ingest jobs.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from shiptally.functions import json
from shiptally.functions.keys import entity_key
from shiptally.functions.text import parse_decimal
from shiptally.functions.times import MICROS_PER_HOUR, micros_between, utc_date, week_of
from shiptally.model import MODELS
from shiptally.model.columns import to_select_exprs, flatten
from shiptally.operators.asof import as_of_join
from shiptally.operators.frames import left_join_skewed, prepare_for_skew_join
from shiptally.operators.relations import join_parent_columns
from shiptally.plans.ingest.endpoints import (
    Endpoint,
    declare_survey_question_key,
    get_endpoints_for_models,
    declare_seat_key,
)
from shiptally.plans.ingest.loading import posted_changes
from shiptally.plans.ingest.validation import valid_posts
from shiptally.sources import Export, Models, Source, Store, open_models
from shiptally.sources.scratch import materialize

SURVEY_QUESTION_KEY = ["survey_id", "question_id"]
TOOL_KEY = ["organization_id", "tool_category"]


def metric_series_by_tag(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the daily count, total and mean of each numeric metric per tag (null if untagged).

    Values are posted as strings; those that do not parse as plain decimals count as `unreadable`.
    """
    definitions, values, tags = _read_metrics(open_models(spark, data))
    numeric_value = parse_decimal("value")
    daily_series = (
        left_join_skewed(values, tags.selectExpr("value_id AS id", "tag_id"), "id")
        .filter("computed_at IS NOT NULL")
        .groupBy("definition_id", "tag_id", utc_date("computed_at").alias("day"))
        .agg(
            F.count(numeric_value).alias("numbers"),
            count_if(numeric_value.isNull()).alias("unreadable"),
            F.sum(numeric_value).alias("total"),
            avg(numeric_value).alias("mean"),
        )
    )
    numeric_definitions = definitions.filter("value_type.category = 'Numeric'").select(
        "id"
    )
    return join_parent_columns(
        daily_series,
        "definition_id",
        prepare_for_skew_join(numeric_definitions),
        "left_semi",
    )


def _read_metrics(models: Models) -> list[DataFrame]:
    model_names = ["metrics_Definition", "metrics_Value", "metrics_ValueTag"]
    if isinstance(models, Store):
        return [models[name] for name in model_names]
    posts = materialize(
        _read_endpoint_posts(models, *get_endpoints_for_models(*model_names))
    )
    return [posted_changes(posts, name).as_table() for name in model_names]


def survey_results(spark: SparkSession, data: Source) -> DataFrame:
    """Count responses per survey and question, split by answer for Likert and multiple-choice types.

    Numeric questions also get a mean. If a response is posted more than once, its first text is used.
    """
    responses, questions = _read_responses_and_questions(open_models(spark, data))
    response_counts = join_parent_columns(
        responses.filter("response IS NOT NULL")
        .groupBy(*SURVEY_QUESTION_KEY, "response")
        .count(),
        "question_id",
        prepare_for_skew_join(questions.select("id", "response_type")),
        "left",
        response_type="response_type.category",
    )
    response_type = col("response_type")
    count = col("count")
    answer = when(response_type.isin("LikertScale", "MultipleChoice"), col("response"))
    numeric_value = when(response_type == "NumericEntry", parse_decimal("response"))
    answers = materialize(
        response_counts.groupBy(
            *SURVEY_QUESTION_KEY, answer.alias("answer"), response_type
        ).agg(
            F.sum(count).alias("responses"),
            (
                F.sum(numeric_value * count)
                / F.sum(when(numeric_value.isNotNull(), count))
            ).alias("mean_value"),
        )
    )
    totals = answers.groupBy(*SURVEY_QUESTION_KEY).agg(
        F.sum("responses").alias("total")
    )
    return answers.join(prepare_for_skew_join(totals), SURVEY_QUESTION_KEY).selectExpr(
        *SURVEY_QUESTION_KEY,
        "answer",
        "response_type",
        "responses",
        "responses / total AS share",
        "mean_value",
    )


def _read_responses_and_questions(models: Models) -> tuple[DataFrame, DataFrame]:
    if isinstance(models, Store):
        responses = join_parent_columns(
            models["survey_QuestionResponse"],
            "survey_question_id",
            models["survey_SurveyQuestionAssociation"],
            "inner",
            *SURVEY_QUESTION_KEY,
        )
        return responses, models["survey_Question"]
    endpoint = Endpoint("survey_question_response")
    key_exprs = to_select_exprs(
        declare_survey_question_key(endpoint, "uid? source?")
        | {"uid": endpoint.text("data_uid")}
    )
    responses = (
        _read_endpoint_posts(models, "survey_question_response")
        .groupBy(*map(expr, key_exprs))
        .agg(
            min_by(expr(endpoint.text("data_response?")), "position").alias("response")
        )
    )
    question_changes = posted_changes(
        _read_endpoint_posts(models, "survey_question"), "survey_Question"
    )
    return responses, question_changes.as_table()


def tool_adoption_weekly(spark: SparkSession, data: Source) -> DataFrame:
    """Count active, new and retained users per organization, tool category and week.

    A user is retained if they were also active in the previous week.
    """
    previous_active_week = lag("week").over(
        Window.partitionBy(*TOOL_KEY, "user_id").orderBy("week")
    )
    return (
        _read_tool_usage(open_models(spark, data))
        .select(*TOOL_KEY, "user_id", week_of("used_at").alias("week"))
        .distinct()
        .withColumn("days_away", datediff("week", previous_active_week))
        .groupBy(*TOOL_KEY, "week")
        .agg(
            F.count("*").alias("active_users"),
            count_if(isnull("days_away")).alias("new_users"),
            count_if(col("days_away") == 7).alias("retained_users"),
        )
    )


def tool_impact_on_pull_requests(
    spark: SparkSession,
    data: Source,
    tool_category: str = "CodeAssistant",
    look_back_hours: int = 720,
) -> DataFrame:
    """Compute merged pull request counts and cycle time by organization, week and `assisted` flag.

    A pull request is assisted if its author used a tool in `tool_category`, in any organization, at
    merge time or up to `look_back_hours` before. Only the latest usage event is matched, so multiple
    events do not inflate the counts.
    """
    models = open_models(spark, data)
    usage = _read_tool_usage(models).filter(col("tool_category") == tool_category)
    usage = usage.selectExpr("user_id AS author_id", "used_at AS merged_at")
    merged_prs = (
        _read_pull_requests(models).filter("state.category = 'Merged'").drop("state")
    )
    micros_since_last_use = micros_between("match.merged_at", "merged_at")
    is_assisted = coalesce(
        micros_since_last_use <= look_back_hours * MICROS_PER_HOUR, lit(False)
    )
    return (
        as_of_join(merged_prs, usage, "author_id", "merged_at")
        .groupBy(
            "organization_id",
            week_of("merged_at").alias("week"),
            is_assisted.alias("assisted"),
        )
        .agg(
            F.count("*").alias("pull_requests"),
            count_distinct("author_id").alias("authors"),
            (avg(micros_between("created_at", "merged_at")) / MICROS_PER_HOUR).alias(
                "avg_cycle_hours"
            ),
        )
    )


def _read_pull_requests(models: Models) -> DataFrame:
    if isinstance(models, Store):
        pull_requests = models["vcs_PullRequest"].filter("merged_at IS NOT NULL")
        pull_requests = pull_requests.select(
            "repository_id", "author_id", "state", "created_at", "merged_at"
        )
        repositories = models["vcs_Repository"]
        return join_parent_columns(
            pull_requests, "repository_id", repositories, "left", "organization_id"
        )
    endpoint = Endpoint("vcs_pull_request")
    source, *key_parts = endpoint.texts(
        "data_pull_request", "source organization repository id"
    )
    first_write_cols = {
        "organization_id": entity_key(source, key_parts[0]),
        "author_id": entity_key(source, endpoint.text("data_pull_request_author")),
    }
    last_write_cols = {
        "state": endpoint.enum("data_pull_request_state"),
        "created_at": endpoint.time("data_pull_request_create_time"),
        "merged_at": endpoint.time("data_pull_request_merge_time"),
    }
    return (
        _read_endpoint_posts(models, "vcs_pull_request")
        .selectExpr(
            "position",
            *to_select_exprs(
                first_write_cols
                | last_write_cols
                | {"id": entity_key(source, *key_parts)}
            ),
        )
        .groupBy("id")
        .agg(
            min_by(struct(*first_write_cols), "position").alias("first"),
            max_by(struct(*last_write_cols), "position").alias("last"),
        )
        .select("first.*", "last.*")
    )


def _read_tool_usage(models: Models) -> DataFrame:
    if isinstance(models, Store):
        usage = models["vcs_UserToolUsage"].select("user_tool_id", "used_at")
        seats = flatten(models["vcs_UserTool"], MODELS["vcs_UserTool"])
        return join_parent_columns(
            usage, "user_tool_id", seats, "inner", *TOOL_KEY, "user_id"
        )
    endpoint = Endpoint("vcs_user_tool_usage")
    columns = declare_seat_key(endpoint) | {
        "tool_category": json.get_field_text(endpoint.json("data_tool"), "category"),
        "used_at": endpoint.time("data_used_at"),
    }
    return _read_endpoint_posts(models, "vcs_user_tool_usage").selectExpr(
        *to_select_exprs(columns)
    )


def _read_endpoint_posts(export: Export, *endpoints: str) -> DataFrame:
    return valid_posts(export.spread("api_posts"), endpoints)

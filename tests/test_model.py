from shiptally.model import MODELS, load_tiers
from shiptally.model.columns import conform_to_schema, derived_columns, flatten
from shiptally.sources import Export, Store
from shiptally.sources.export import split_by_model
from shiptally.sources.layout import SHARED_TABLES
from tests.support import enum, rows


def test_referenced_models_load_in_earlier_tiers():
    tier_by_model = {
        name: index for index, tier in enumerate(load_tiers(MODELS)) for name in tier
    }
    assert len(MODELS) == 86
    for model in MODELS.values():
        for parent in set(model.references.values()) - {model.name}:
            assert tier_by_model[parent] < tier_by_model[model.name]


def test_every_model_supports_read_flatten_and_key_derivation_on_empty_store(
    spark, store_dir
):
    store = Store(spark, store_dir)
    for name, model in MODELS.items():
        assert dict(store[name].dtypes) == model.columns
        flat_df = flatten(store[name], model).selectExpr(
            "*", f"{model.id_from()} AS recomputed"
        )
        assert flat_df.columns == [
            *model.columns,
            *derived_columns(model),
            "recomputed",
        ]


def test_conform_to_schema_adds_casts_reorders_and_drops_columns(spark):
    raw_df = spark.createDataFrame(
        [("x", "12", "b")], "unknown string, number string, id string"
    )
    build_df = conform_to_schema(raw_df, MODELS["cicd_Build"])
    assert build_df.columns == list(MODELS["cicd_Build"].columns)
    assert rows(build_df, "id", "number", "status") == [("b", 12, None)]


def test_flatten_extracts_counts_and_raw_json_fields(spark):
    survey = spark.range(1).selectExpr(
        """'{"questionCount": 4, "responseCount": "9"}' AS stats"""
    )
    flat_df = flatten(
        conform_to_schema(survey, MODELS["survey_Survey"]), MODELS["survey_Survey"]
    )
    assert rows(flat_df, "question_count", "invitation_count", "response_count") == [
        (4, None, None)
    ]

    model = MODELS["qa_TestExecution"]
    execution = spark.range(1).selectExpr(
        """'{"name": "Tab", "os": 12.10, "type": null}' AS device_info"""
    )
    devices = rows(
        flatten(conform_to_schema(execution, model), model),
        *list(derived_columns(model))[-4:],
    )
    assert devices == [('"Tab"', "12.10", None, "null")]


def test_models_in_shared_export_table_have_consistent_column_types(spark, tiny):
    for table in SHARED_TABLES:
        combined_df, schemas = split_by_model(Export(spark, tiny).table(table), table)
        for columns in schemas.values():
            assert all(
                columns.get(name, dtype) == dtype for name, dtype in combined_df.dtypes
            )


def test_nested_children_are_readable_as_models(spark, export):
    steps = [
        {"uid": "1", "status_category": "Failed"},
        {"uid": "1"},
        {"name": "no uid"},
        None,
    ]
    models = Export(spark, export(cicd_builds=[{"id": "p|b", "steps": steps}]))
    assert rows(models["cicd_BuildStep"], "id", "status") == [("p|b|1", enum("Failed"))]


def test_create_views_registers_flattened_views_and_key_function(spark, export):
    session = spark.newSession()
    task = {"id": "|1", "uid": "1", "status": enum("Done")}
    Export(session, export(tms_tasks=[task])).create_views()
    query = (
        "SELECT status_category FROM tms_Task WHERE id = entity_key(array(source, uid))"
    )
    assert rows(session.sql(query)) == [("Done",)]

"""Test set-based upsert and delete replay against a sequential reference implementation."""

import random
from datetime import timedelta

import pytest

from shiptally.model import MODELS
from shiptally.operators.deletes import DeleteLedger
from shiptally.operators.fanout import ChangeSet
from shiptally.operators.upsert import (
    POSITION_TYPE,
    get_state_after,
    restore_state,
    upsert,
)
from shiptally.sources import Store
from shiptally.sources.scratch import materialize
from tests.support import START, rows

COLUMNS = ["name", "platform", "origin"]
ROW_SCHEMA = "id string, name string, platform string, origin string"
DELETE_SCHEMA = f"origin string, position {POSITION_TYPE}"
RULES = [("name", "platform", "origin"), ("name", "origin"), ()]


def random_values(rng: random.Random) -> dict:
    return {column: rng.choice(["a", "b", "c", None]) for column in COLUMNS}


def random_history(
    rng: random.Random, num_rules: int
) -> tuple[list[dict], list[dict], list[dict]]:
    """Generate existing rows, changes and deletes, with key skew and frequent timestamp ties.

    About a third of the changes target a single id.
    """
    positions = [
        (START + timedelta(seconds=20 * rng.randrange(40)), n, 0) for n in range(160)
    ]
    existing_rows = [{"id": str(n)} | random_values(rng) for n in range(0, 60, 2)]
    changes = [
        {"id": str(max(0, rng.randrange(-25, 50))), "position": position}
        | {"rule": rng.randrange(num_rules)}
        | random_values(rng)
        for position in positions[6:]
    ]
    deletes = [
        {"origin": random_values(rng)["origin"], "position": p} for p in positions[:6]
    ]
    return existing_rows, changes, deletes


def apply_sequentially(
    existing_rows: list[dict], operations: list[dict]
) -> tuple[list[tuple], list[tuple]]:
    table = {row["id"]: dict(row) for row in existing_rows}
    deletions = []
    for op in sorted(operations, key=lambda op: op["position"]):
        if "id" not in op:
            deleted_keys = [
                key
                for key, row in table.items()
                if row["origin"] == (op["origin"] or "none")
            ]
            deletions += [
                (table.pop(key)["id"], op["position"][1]) for key in deleted_keys
            ]
        elif op["id"] in table:
            table[op["id"]].update({column: op[column] for column in RULES[op["rule"]]})
        else:
            table[op["id"]] = dict(op)
    return [
        tuple(table[key][c] for c in ["id", *COLUMNS]) for key in sorted(table)
    ], sorted(deletions)


def make_changes_df(spark, changes: list[dict]):
    return spark.createDataFrame(
        changes, f"{ROW_SCHEMA}, position {POSITION_TYPE}, rule int"
    )


@pytest.mark.parametrize("seed", range(3))
def test_out_of_order_batches_with_duplicates_match_sequential_upserts(spark, seed):
    rng = random.Random(seed)
    existing_rows, changes, _ = random_history(rng, len(RULES))
    existing_rows = existing_rows if seed else []
    shuffled_changes = rng.sample(changes + changes[:40], len(changes) + 40)
    target_df = (
        spark.createDataFrame(existing_rows, ROW_SCHEMA) if existing_rows else None
    )
    for batch in range(3):
        target_df = materialize(
            upsert(target_df, make_changes_df(spark, shuffled_changes[batch::3]), RULES)
        )
    assert (
        rows(target_df, "id", *COLUMNS) == apply_sequentially(existing_rows, changes)[0]
    )


def test_upsert_preserves_columns_absent_from_changes(spark):
    target_df = spark.createDataFrame([("1", "kept")], "id string, note string")
    change = {
        "id": "1",
        "position": (START, 1, 0),
        "rule": 1,
        "name": "new",
        "platform": "ignored",
    }
    merged_df = upsert(target_df, make_changes_df(spark, [change]), RULES)
    assert rows(merged_df, "note", "name", "platform", "_writes") == [
        ("kept", "new", None, 1)
    ]


@pytest.mark.parametrize("seed", range(2))
def test_rebuilt_rows_restore_other_writers_post_delete_updates(spark, seed):
    existing_rows, changes, _ = random_history(random.Random(seed), len(RULES))
    delete_position = sorted(change["position"] for change in changes)[
        len(changes) // 2
    ]
    later_changes = [
        change for change in changes if change["position"] > delete_position
    ]
    target_df = upsert(
        spark.createDataFrame(existing_rows, ROW_SCHEMA),
        make_changes_df(spark, changes),
        RULES,
    )
    deletions = [(str(n), delete_position) for n in range(60)]
    deletions_df = spark.createDataFrame(deletions, f"id string, t {POSITION_TYPE}")
    post_delete_state_df = materialize(
        get_state_after(target_df.join(deletions_df, "id"), "t", [])
    )

    insert_only_df = make_changes_df(
        spark, [change for change in later_changes if change["rule"] == 2]
    )
    expected_rows = apply_sequentially(
        [], [change for change in later_changes if change["rule"] < 2]
    )[0]
    restored_df = restore_state(
        upsert(None, insert_only_df, RULES), post_delete_state_df
    ).filter("_set_origin IS NOT NULL")
    assert rows(restored_df, "id", "name", "origin") == [
        (row_id, name, origin) for row_id, name, _, origin in expected_rows
    ]
    fully_rebuilt_df = upsert(None, make_changes_df(spark, later_changes), RULES)
    assert rows(restore_state(fully_rebuilt_df, post_delete_state_df)) == rows(
        fully_rebuilt_df
    )


@pytest.mark.parametrize(
    ("seed", "rules", "batches"), [(1, 2, 1), (2, 3, 2), (3, 3, 3)]
)
def test_batched_deletes_and_upserts_match_sequential_replay(
    spark, store_dir, seed, rules, batches
):
    model = MODELS["compute_Application"]
    store = Store(spark, store_dir)
    existing_rows, changes, deletes = random_history(random.Random(seed), rules)
    with store.commit() as commit:
        commit.replace(model.name, spark.createDataFrame(existing_rows, ROW_SCHEMA))
    for batch in range(batches):
        changes_df = materialize(make_changes_df(spark, changes[batch::batches]))
        deletes_df = spark.createDataFrame(deletes[batch::batches], DELETE_SCHEMA)
        model_expr = f"'{model.name}' AS model"
        change_keys_df = changes_df.selectExpr(
            "position", model_expr, "id", "origin", "rule < 2 AS sets"
        )
        with store.commit() as commit:
            deletes_df = materialize(deletes_df.selectExpr("*", model_expr))
            ledger = DeleteLedger(
                commit, "posts", [model.name], change_keys_df, deletes_df
            )
            ledger.apply(
                ChangeSet(model, changes_df, RULES[:rules]),
                store.read_like("sent", changes_df),
            )
            commit.append("sent", changes_df)
    deletions = rows(store.read("posts_removals"), "id", "removed_at.seq")
    actual = rows(store[model.name], "id", *COLUMNS), deletions
    assert actual == apply_sequentially(existing_rows, changes + deletes)

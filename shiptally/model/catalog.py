"""Registry of models by name, and the load order implied by their foreign keys."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import groupby

from shiptally.model import code, feedback, planning, shipping

MODELS = {
    model.name: model
    for model in (*planning.MODELS, *code.MODELS, *shipping.MODELS, *feedback.MODELS)
}


@cache
def depth(table: str) -> int:
    """Return the length of a table's longest foreign key chain, or 0 if it is not a model."""
    parents = (
        set(MODELS[table].references.values()) - {table} if table in MODELS else set()
    )
    return max((depth(parent) + 1 for parent in parents), default=0)


def load_tiers(tables: Iterable[str]) -> list[list[str]]:
    """Group tables into dependency tiers, parents first. No table references another in its tier."""
    return [list(tier) for _, tier in groupby(sorted(tables, key=depth), depth)]


@dataclass(frozen=True)
class Relation:
    """A relationship to the related `model` through the foreign key `column`."""

    model: str
    column: str
    to_parent: bool


@cache
def relations(name: str) -> dict[str, Relation]:
    """Return a model's parent and child relations, keyed by relation name.

    A parent relation is named after its foreign key column, e.g. `pipeline` for `pipeline_id`. A
    child relation combines the child model with that name, e.g. `cicd_Build_by_pipeline`.
    """
    parents = {
        column.removesuffix("_id"): Relation(parent, column, to_parent=True)
        for column, parent in MODELS[name].references.items()
    }
    children = {
        f"{child.name}_by_{column.removesuffix('_id')}": Relation(
            child.name, column, False
        )
        for child in MODELS.values()
        for column, parent in child.references.items()
        if parent == name
    }
    return parents | children

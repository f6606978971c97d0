"""Types and helpers for declaring the table schemas of the canonical model."""

from collections.abc import Mapping
from dataclasses import dataclass

from shiptally.functions.keys import entity_key, epoch_ms_text

TEXT = "string"
JSON = "string"
TIME = "timestamp"
ENUM = "struct<category:string,detail:string>"
MEASURE = "struct<type:string,value:string>"
CONDITION = "struct<description:string,condition:string>"
CHANGELOG = f"array<struct<status:{ENUM},changed_at:bigint>>"


@dataclass(frozen=True)
class Model:
    """Schema of a table with an `id` derived from `key`, an `origin` and a `refreshed_at`.

    `columns` maps each column to its Spark type, and `references` maps each foreign key column to
    the model it references.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    references: Mapping[str, str]

    def id_from(self, key_exprs: Mapping[str, str] | None = None) -> str:
        """Build the SQL expression for a row's id from `key_exprs` (default: the key columns)."""
        exprs = {
            column: key_exprs[column] if key_exprs else column for column in self.key
        }
        return entity_key(
            *(
                epoch_ms_text(expr) if self.columns[column] == TIME else expr
                for column, expr in exprs.items()
            )
        )


@dataclass(frozen=True)
class Ref:
    """Marks a column as a foreign key to another model's id."""

    model: str


def model(
    name: str, key: str, untyped_cols: str = "", /, **typed_cols: str | Ref
) -> Model:
    """Declare a model from space-separated column names and typed keyword columns.

    Columns in `key` or `untyped_cols` with no explicit type default to timestamp if their name ends
    in `_at`, and to string otherwise.
    """
    declared = {
        c: TIME if c.endswith("_at") else TEXT for c in f"{key} {untyped_cols}".split()
    } | typed_cols
    columns = {
        column: TEXT if isinstance(dtype, Ref) else dtype
        for column, dtype in declared.items()
    }
    return Model(
        name,
        tuple(key.split()),
        {"id": TEXT, **columns, "origin": TEXT, "refreshed_at": TIME},
        {
            column: dtype.model
            for column, dtype in declared.items()
            if isinstance(dtype, Ref)
        },
    )


def link(name: str, /, **foreign_keys: str) -> Model:
    """Declare a many-to-many junction table, keyed by its two foreign keys in the order given."""
    return model(
        name,
        " ".join(foreign_keys),
        **{column: Ref(target) for column, target in foreign_keys.items()},
    )

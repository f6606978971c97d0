"""The canonical data model: tables, primary and foreign keys, and derived columns."""

from shiptally.model.catalog import MODELS, load_tiers
from shiptally.model.spec import Model

__all__ = ["MODELS", "Model", "load_tiers"]

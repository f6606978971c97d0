import pytest

from shiptally.model import MODELS
from shiptally.plans.quality import orphan_references
from tests.support import at, rows


def test_models_have_at_most_one_self_reference():
    assert all(
        list(model.references.values()).count(name) <= 1
        for name, model in MODELS.items()
    )

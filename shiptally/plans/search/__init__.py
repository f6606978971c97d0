"""Full-text search."""

from shiptally.plans.search.commits import (
    commit_search,
    commit_search_english,
    commit_search_indexed,
    commit_term_index,
)
from shiptally.plans.search.phrases import commit_index_upkeep

__all__ = [
    "commit_index_upkeep",
    "commit_search",
    "commit_search_english",
    "commit_search_indexed",
    "commit_term_index",
]

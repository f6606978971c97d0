"""Helpers for the `source://a/b/c` URIs that build scripts use for runs, commits and artifacts."""


def is_valid_uri(uri: str) -> str:
    """Return SQL that checks a URI has four non-empty parts without slashes (null if null)."""
    return rf"{uri} RLIKE r'^[^/]+://[^/]+/[^/]+/[^/]+\z'"


def split_uri(uri: str) -> list[str]:
    """Return SQL expressions for the four parts of a well-formed URI."""
    segments = [f"split_part({uri}, '/', {position})" for position in (3, 4, 5)]
    return [f"substring_index({uri}, '://', 1)", *segments]

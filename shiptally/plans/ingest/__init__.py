"""Ingest pushed data (endpoint posts and CI/CD events) into the canonical models."""

from shiptally.plans.ingest.events import ingest_cd_events, ingest_ci_events

__all__ = [
    "ingest_cd_events",
    "ingest_ci_events",
]

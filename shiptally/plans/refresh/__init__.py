"""End-to-end refresh job, from connector output to published dashboards."""

from shiptally.plans.refresh.everything import refresh_sources_to_dashboards

__all__ = ["refresh_sources_to_dashboards"]

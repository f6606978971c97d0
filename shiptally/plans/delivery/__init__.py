"""Delivery performance metrics covering merged pull requests, deployments and incidents."""

from shiptally.plans.delivery.changesets import deployment_changesets
from shiptally.plans.delivery.metrics import (
    change_failure_rate,
    delivery_scorecard,
    deployment_frequency,
    environment_promotion_times,
    incident_suspect_deployment,
    lead_time_for_changes,
    time_to_restore,
)
from shiptally.plans.delivery.releases import release_bug_scorecard

__all__ = [
    "change_failure_rate",
    "delivery_scorecard",
    "deployment_changesets",
    "deployment_frequency",
    "environment_promotion_times",
    "incident_suspect_deployment",
    "lead_time_for_changes",
    "release_bug_scorecard",
    "time_to_restore",
]

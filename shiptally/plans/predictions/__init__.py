"""Predictive models trained on historical data, saved in the store and evaluated on holdout data."""

from shiptally.plans.predictions.build_risk import build_failure_risk
from shiptally.plans.predictions.task_points import task_points_estimate

__all__ = ["build_failure_risk", "task_points_estimate"]

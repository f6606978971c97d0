"""Data quality checks for keys, referential integrity and required columns."""

from shiptally.plans.quality.jobs import key_audit, orphan_references

__all__ = ["key_audit", "orphan_references"]

"""Quality grading of water-monitoring results on Apache Spark."""

from aquagrade.rules import DEFAULT_RULES, GradingRules

__all__ = ["DEFAULT_RULES", "GradingRules"]

"""Transaction loading, customer segmentation and portfolio reporting for a retail bank, on Spark."""

from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.session import build_session

__all__ = ["DEFAULT_RULES", "Rules", "build_session"]

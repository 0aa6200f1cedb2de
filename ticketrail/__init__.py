"""Kitchen service-time reporting and analytics for restaurant orders, built on Spark."""

from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.session import build_session

__all__ = ["DEFAULT_RULES", "Rules", "build_session"]

"""Sales-lead reporting and analytics on Apache Spark."""

from leadflow.clock import ReportClock
from leadflow.functions.qa_rules import QaRules

__all__ = ["QaRules", "ReportClock"]

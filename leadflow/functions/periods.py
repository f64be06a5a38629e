"""The five overlapping reporting periods and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TREND_DAYS = 21
FLOW_DAYS = 7

DAY_FORMAT = "dd/MM"
DATE_FORMAT = "dd/MM/yyyy"
MONTH_FORMAT = "MM/yyyy"


def previous_month_start(as_of: Column) -> Column:
    """Return the first day of the month before `as_of`, the start of the earliest period."""
    return F.trunc(F.add_months(as_of, -1), "month")


def period_conditions(day: Column, as_of: Column) -> dict[str, Column]:
    """Check whether `day` falls in each period of the report dated `as_of`; null if `day` is null.

    The periods are today, yesterday, month to date, the full previous month, and the previous
    month up to the same day of the month (clamped to its last day).
    """
    month_start = F.trunc(as_of, "month")
    previous_start = previous_month_start(as_of)
    return {
        "hoy": day == as_of,
        "ayer": day == F.date_sub(as_of, 1),
        "mtd": day.between(month_start, as_of),
        "pm_full": day.between(previous_start, F.date_sub(month_start, 1)),
        "pm_mtd": day.between(previous_start, F.add_months(as_of, -1)),
    }


def date_labels(as_of: Column) -> dict[str, Column]:
    """Return display labels for the report date, its month and the previous month."""
    return {
        "today_lbl": F.date_format(as_of, DATE_FORMAT),
        "mes_act": F.date_format(as_of, MONTH_FORMAT),
        "mes_ant": F.date_format(previous_month_start(as_of), MONTH_FORMAT),
    }


def flow_period_label(as_of: Column, days: int = FLOW_DAYS) -> Column:
    """The caption of the flow diagrams, such as `16/03 – 22/03 (últimos 7 días)`."""
    return F.format_string(
        f"%s – %s (últimos {days} días)",
        F.date_format(F.date_sub(as_of, days - 1), DAY_FORMAT),
        F.date_format(as_of, DAY_FORMAT),
    )

"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leadflow.plans import (
    activity,
    analysis,
    audits,
    dashboard,
    history,
    leads,
    people,
    predictions,
    report,
    spend,
    streams,
)

_MODULES = (
    report,
    leads,
    spend,
    dashboard,
    analysis,
    history,
    activity,
    audits,
    people,
    predictions,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

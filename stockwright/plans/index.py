"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockwright.plans import (
    planning,
    quality,
    selling,
    sql_access,
    stock,
    suppliers,
    updates,
    warehouse,
)

PLAN_MODULES = (
    stock,
    planning,
    suppliers,
    warehouse,
    selling,
    quality,
    updates,
    sql_access,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }

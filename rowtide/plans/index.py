"""Look up plans and their reference SQL by name."""

from __future__ import annotations

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "capture",
    "topics",
    "landing",
    "basics",
    "merging",
    "loading",
    "streams",
    "history",
    "quality",
    "maintenance",
    "activity",
    "lineage",
    "estimates",
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name."""
    modules = [importlib.import_module(f"{__package__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the DuckDB query that exactly reproduces the plan's result, or None if there is none."""
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)

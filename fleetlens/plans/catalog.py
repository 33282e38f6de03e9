"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans import (
    geography,
    history,
    ingest,
    learning,
    live,
    quality,
    service,
    sketches,
    tasks,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name and ordered by module."""
    return {
        name: member
        for module in (
            tasks,
            ingest,
            history,
            live,
            quality,
            geography,
            service,
            sketches,
            learning,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

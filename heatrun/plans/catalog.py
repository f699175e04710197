"""Discovery of named queries for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heatrun.plans import (
    charts,
    cycles,
    estimates,
    ingest,
    log_files,
    loggers,
    sensors,
    signals,
    steady_state,
    streams,
    studies,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    steady_state,
    ingest,
    log_files,
    warehouse,
    signals,
    charts,
    sensors,
    studies,
    loggers,
    cycles,
    estimates,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

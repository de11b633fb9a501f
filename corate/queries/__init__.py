"""Predefined jobs that run against a data folder.

Each is a function ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that also
write files, tables or models take the destination folder as a third argument, ``output``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from corate.queries import (
    evaluation,
    graph,
    loading,
    matrix,
    recommendations,
    reports,
    similarity,
    stages,
    steps,
    streams,
    text_formats,
    upkeep,
)

MODULES = (
    stages,
    loading,
    text_formats,
    matrix,
    steps,
    recommendations,
    upkeep,
    streams,
    reports,
    similarity,
    evaluation,
    graph,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Discover the jobs that the CLI can list and run on a data folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "vault",
    "marts",
    "plans",
    "streaming",
    "quality",
    "analytics",
    "risk",
    "graph",
    "sketches",
    "learning",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public DataFrame-returning functions of each area's `jobs` module, keyed by name."""
    return {
        name: member
        for area in AREAS
        for module in [import_module(f"strongroom.{area}.jobs")]
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }

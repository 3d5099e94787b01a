"""Finding the ready-made queries by name."""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "ingestion",
    "plans",
    "models",
    "quality",
    "reports",
    "history",
    "analytics",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """What each package's ``queries`` module exports: functions of a session and a folder."""
    modules = [import_module(f"ledgerlake.{package}.queries") for package in PACKAGES]
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }

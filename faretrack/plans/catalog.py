"""Lookup of the named jobs by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faretrack.plans import dashboard, fares, history, live, messages, releases, streams, zoning

_MODULES = (history, zoning, fares, live, dashboard, messages, streams, releases)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and fn.__annotations__.get("return") in ("DataFrame", DataFrame):
                found[name] = fn
    return found

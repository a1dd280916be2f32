"""Predefined jobs over a dataset directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A plan only connects tables to the library's operators and jobs. Plans that write data use a new
directory under `spark.checkpoint.dir`. If a plan can be expressed in plain SQL, the adjacent
`<PLAN>_SQL` constant holds a DuckDB reference query that the tests compare its output against.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans by name: the public functions defined in this package's modules, excluding `common`."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name != "common"
    ]
    modules = [import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

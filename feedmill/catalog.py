"""Discovery of runnable jobs and their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from feedmill import plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in `feedmill.plans`, keyed by name."""
    functions_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if inspect.isfunction(member) and member.__module__ == module_info.name:
                functions_by_name[name] = member
    return {
        name: job for name, job in functions_by_name.items() if not name.startswith("_")
    }


def get_reference_sql() -> dict[str, str]:
    """Return the equivalent DuckDB query for each job that has one, keyed by job name."""
    sql_files = {name: resources.files(plans) / f"{name}.sql" for name in jobs()}
    return {
        name: file.read_text(encoding="utf-8")
        for name, file in sql_files.items()
        if file.is_file()
    }

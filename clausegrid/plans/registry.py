"""Registry of the built-in queries and jobs, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from clausegrid import plans


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every `queries` and `jobs` module, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith((".queries", ".jobs")):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    plans_by_name[name] = function
    return plans_by_name


def get_sql_statements() -> dict[str, str]:
    """Return the equivalent DuckDB query for each plan that has one. The queries read views named after the tables."""
    root = resources.files(plans)
    shared_sql = root.joinpath("shared_terms.sql").read_text("utf-8")
    sql_files = (
        file
        for subdir in root.iterdir()
        if subdir.is_dir()
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sql_files
    }

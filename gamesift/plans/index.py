"""Discovery of jobs and queries, indexed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from gamesift import plans
from gamesift.plans.steps import Report


def discover_jobs() -> dict[str, Callable]:
    """Find public functions in the `jobs` modules that take `(inputs, warehouse, ...)` and return a `Report`."""
    functions = _find_public_functions("jobs", ["inputs", "warehouse"])
    return {
        name: job
        for name, job in functions.items()
        if job.__annotations__["return"] is Report
    }


def discover_queries() -> dict[str, Callable]:
    """Find public functions in the `queries` modules that take `(spark, data_dir, ...)`."""
    return _find_public_functions("queries", ["spark", "data_dir"])


def _find_public_functions(
    module_name: str, leading_params: list[str]
) -> dict[str, Callable]:
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{subpackage}.{module_name}")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == leading_params
    }

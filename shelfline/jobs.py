"""Discover job functions and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType


def get_all_jobs() -> dict[str, Callable]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    modules = (
        import_module(module.name)
        for package in map(import_module, ("shelfline.plans", "shelfline.streaming"))
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }

"""Discover queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from filinglens import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every subpackage of `filinglens.plans`, keyed by name."""
    packages = [
        f"{plans.__name__}.{module_info.name}"
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(
            importlib.import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }

"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = ("sources", "plans", "streaming", "models")

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find all public functions that require only `(spark, data_dir)` and return a DataFrame."""
    return {
        name: function
        for module in _iter_job_modules()
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(function)
    }


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = import_module(f"buyerflow.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield import_module(module.name)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )

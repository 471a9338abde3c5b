"""Discovery of batch and streaming jobs."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the functions that ``plans`` and ``streaming`` modules export in ``__all__``, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }

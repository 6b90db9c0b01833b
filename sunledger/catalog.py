"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from sunledger import plans, streaming


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions under `plans` and `streaming` whose first parameter is `spark`."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, obj in vars(importlib.import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(obj) and obj.__module__ == module_info.name
                )
                if (
                    is_module_function
                    and not name.startswith("_")
                    and inspect.getfullargspec(obj).args[:1] == ["spark"]
                ):
                    jobs_by_name[name] = obj
    return jobs_by_name

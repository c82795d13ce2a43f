"""Job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("stridebook.plans", "stridebook.streaming", "stridebook.models")


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name.

    A job is a public function whose only positional parameters are ``spark`` and ``data_dir``.
    """
    jobs = {}
    for package in map(import_module, _PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                is_candidate = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                if is_candidate and inspect.getfullargspec(func).args == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = func
    return jobs

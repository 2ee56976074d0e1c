"""Discovery of the jobs and reports that can be run on a source directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

PACKAGES = ("plans", "reports", "audits", "analytics", "graph", "models", "streaming")


def all_jobs() -> dict[str, Callable]:
    """Return all jobs, keyed by name.

    A job is a public function that requires only ``spark`` and ``source`` and returns a DataFrame.
    """
    jobs = {}
    for package in PACKAGES:
        package_path = importlib.import_module(f"guildbook.{package}").__path__
        for module_info in pkgutil.iter_modules(
            package_path, prefix=f"guildbook.{package}."
        ):
            members = vars(importlib.import_module(module_info.name)).items()
            jobs |= {
                name: member
                for name, member in members
                if _is_job(member, module_info.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__[0] == "_"
    ):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]

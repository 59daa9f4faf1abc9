"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import natalytics
from natalytics.study import Job

TOPICS = (
    "features",
    "plans",
    "quality",
    "analysis",
    "monitoring",
    "streaming",
    "models",
)


def discover_jobs() -> dict[str, Job]:
    """Return all ``@job`` functions in the topic packages, keyed by name and in `TOPICS` order."""
    jobs = {}
    for topic in TOPICS:
        package = importlib.import_module(f"{natalytics.__name__}.{topic}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            namespace = vars(importlib.import_module(module_info.name))
            functions = [
                (name, obj)
                for name, obj in namespace.items()
                if inspect.isfunction(obj)
            ]
            jobs |= {
                name: obj
                for name, obj in functions
                if isinstance(obj, Job) and obj.__module__ == module_info.name
            }
    return jobs

"""Job discovery. A job is a public function whose only required parameters are ``spark`` and ``data_dir``."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.daily",
    "plans.incremental",
    "ingest.queries",
    "warehouse.queries",
    "quality.queries",
    "publishing.queries",
    "revisions.queries",
    "sightings.queries",
    "analytics.queries",
    "streaming.queries",
    "models.queries",
)


def _is_job(func: Callable) -> bool:
    required_params = [
        name
        for name, p in inspect.signature(func).parameters.items()
        if p.default is p.empty
    ]
    return required_params == ["spark", "data_dir"] and not func.__name__.startswith(
        "_"
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = [import_module(f"stormledger.{name}") for name in JOB_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and _is_job(member)
    }

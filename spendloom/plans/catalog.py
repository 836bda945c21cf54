"""Registry of jobs whose only required arguments are ``spark`` and ``data_dir``, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spendloom.plans import (
    books,
    cost_reports,
    line_reports,
    loading,
    mappings,
    monitoring,
    preparation,
    profiles,
    project_reports,
    quality,
    quarantine,
    refresh,
    suggestions,
)

_JOB_MODULES = (
    preparation,
    loading,
    refresh,
    books,
    mappings,
    cost_reports,
    line_reports,
    project_reports,
    quality,
    quarantine,
    monitoring,
    profiles,
    suggestions,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and _get_required_params(function) == ["spark", "data_dir"]
    }


def _get_required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]

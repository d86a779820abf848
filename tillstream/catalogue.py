"""Discovery of jobs that can be run by name on a dataset folder."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_JOB_PACKAGES = (
    "publishing",
    "streaming",
    "audits",
    "maintenance",
    "analytics",
    "models",
)


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def discover_dataset_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public job functions whose required parameters are exactly `spark` and `data_dir`, keyed by name."""
    jobs = {}
    for package in (
        importlib.import_module(f"tillstream.{name}") for name in _JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and _get_required_parameters(function) == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs

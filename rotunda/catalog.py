"""Registry of jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rotunda.settings import Settings

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, data_dir)`` as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


@cache
def all_jobs() -> dict[str, Job]:
    """Discover all jobs in the library and return them keyed by name."""
    for package in ("rotunda.plans", "rotunda.models", "rotunda.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def invoke_job(
    function: Job,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: Settings,
) -> DataFrame:
    """Call a job, passing the warehouse directory and site settings if its signature declares them."""
    optional_args = {"out_dir": out_dir, "settings": settings}
    job_params = inspect.signature(function).parameters
    return function(
        spark,
        data_dir,
        **{name: value for name, value in optional_args.items() if name in job_params},
    )


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run a job by name."""
    return invoke_job(all_jobs()[name], spark, data_dir, out_dir, settings)

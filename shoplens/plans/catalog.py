"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoplens.plans import (
    baskets,
    batch,
    browsing,
    customers,
    incremental,
    learning,
    loading,
    offers,
    products,
    quality,
    segments,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (
    batch,
    loading,
    quality,
    segments,
    customers,
    products,
    baskets,
    offers,
    browsing,
    incremental,
    streams,
    learning,
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_defaults(job: Job) -> dict[str, object]:
    """Return the default value of each job-specific parameter."""
    common = ("spark", "data_dir", "output_dir", "as_of")
    return {
        name: param.default
        for name, param in inspect.signature(job).parameters.items()
        if name not in common
    }

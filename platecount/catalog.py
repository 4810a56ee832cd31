"""Registry of all jobs, indexed by name and by area."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from platecount.plans.adoption import jobs as adoption
from platecount.plans.audits import jobs as audits
from platecount.plans.close import jobs as close
from platecount.plans.dashboard import jobs as dashboard
from platecount.plans.estimates import jobs as estimates
from platecount.plans.loads import jobs as loads
from platecount.plans.makes import jobs as makes
from platecount.plans.pages import jobs as pages
from platecount.plans.trends import jobs as trends
from platecount.streaming import jobs as streams

Job = Callable[..., DataFrame]


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a ``jobs`` module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and inspect.getmodule(job) is module
        and not name.startswith("_")
    }


JOBS_BY_AREA: dict[str, dict[str, Job]] = {
    "close": _discover_jobs(close),
    "loads": _discover_jobs(loads),
    "streams": _discover_jobs(streams),
    "pages": _discover_jobs(pages),
    "dashboard": _discover_jobs(dashboard),
    "adoption": _discover_jobs(adoption),
    "makes": _discover_jobs(makes),
    "trends": _discover_jobs(trends),
    "estimates": _discover_jobs(estimates),
    "audits": _discover_jobs(audits),
}
JOBS: dict[str, Job] = {
    name: job for jobs in JOBS_BY_AREA.values() for name, job in jobs.items()
}

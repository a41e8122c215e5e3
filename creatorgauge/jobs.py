"""Registry of all jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from creatorgauge.models import campaign_orders, captions, hidden_likes, similarity
from creatorgauge.plans import (
    account_analysis,
    audience,
    benchmarks,
    campaigns,
    cohorts,
    content,
    inflated_audiences,
    ingestion,
    insight_metrics,
    intake,
    membership,
    networks,
    public_metrics,
    publishing,
    quality,
    sales_insights,
    scoring,
)
from creatorgauge.streaming import followers, posts

JOB_MODULES = (
    scoring,
    publishing,
    campaigns,
    account_analysis,
    ingestion,
    intake,
    quality,
    public_metrics,
    insight_metrics,
    membership,
    sales_insights,
    content,
    cohorts,
    audience,
    benchmarks,
    networks,
    inflated_audiences,
    posts,
    followers,
    captions,
    hidden_likes,
    campaign_orders,
    similarity,
)


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the jobs defined in `module`: public functions that take `spark` first and return a DataFrame."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[0] == "spark"
        and inspect.signature(member, eval_str=True).return_annotation is DataFrame
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in _discover_jobs(module).items()
}

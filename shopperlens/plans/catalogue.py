"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shopperlens.plans import (
    campaigns,
    coupons,
    dashboard,
    demographics,
    estimates,
    lifecycle,
    loading,
    maintenance,
    predictions,
    quality,
    scoring,
    streams,
)

QUERY_MODULES = (
    quality,
    scoring,
    demographics,
    campaigns,
    coupons,
    dashboard,
    lifecycle,
    estimates,
    loading,
    maintenance,
    streams,
    predictions,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

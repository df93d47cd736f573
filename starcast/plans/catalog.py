"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from starcast.plans import (
    businesses,
    collaborative,
    deliveries,
    features,
    models,
    reports,
    streams,
    updates,
    users,
)

_QUERY_MODULES = (
    businesses,
    collaborative,
    deliveries,
    features,
    models,
    reports,
    streams,
    updates,
    users,
)


def get_named_queries() -> dict[str, Callable]:
    """Map names to the `starcast.plans` functions whose parameters start with `spark, folder`."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }

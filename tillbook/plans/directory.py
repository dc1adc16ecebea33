"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import (
    catalog,
    extracts,
    insights,
    payments,
    pictures,
    printouts,
    reports,
    responses,
    sales,
    sales_steps,
    stock,
    stock_steps,
    streams,
)

_QUERY_MODULES = (
    reports,
    printouts,
    sales,
    payments,
    catalog,
    stock,
    pictures,
    responses,
    streams,
    insights,
)
_STEP_MODULES = (extracts, sales_steps, stock_steps)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query and step modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES + _STEP_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

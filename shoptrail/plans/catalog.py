"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail.plans import (
    engagement,
    graphs,
    learning,
    mining,
    navigation,
    paths,
    raw_log,
    stored,
    streams,
    timelines,
)

_MODULES = (
    raw_log,
    timelines,
    paths,
    navigation,
    engagement,
    stored,
    streams,
    graphs,
    mining,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}

"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from comarca.queries import (
    analyses,
    audits,
    cleaning,
    datasets,
    maintenance,
    models,
    steps,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        datasets,
        maintenance,
        cleaning,
        audits,
        analyses,
        streams,
        models,
        steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}

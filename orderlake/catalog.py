"""Registry of packaged queries by name. Each takes a session and a directory of archived tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.customers import queries as customers
from orderlake.history import queries as history
from orderlake.models import queries as models
from orderlake.plans import previews
from orderlake.plans import queries as plans
from orderlake.quality import queries as quality
from orderlake.reports import queries as reports
from orderlake.sketches import queries as sketches
from orderlake.uploads import queries as uploads

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plans,
        previews,
        uploads,
        quality,
        history,
        customers,
        reports,
        sketches,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

"""Registry of queries by name. Each takes a SparkSession and a directory of landed tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.analytics import queries as analytics
from carbonpanel.estimation import queries as estimation
from carbonpanel.ingest import queries as ingest
from carbonpanel.models import queries as models
from carbonpanel.plans import queries as plans
from carbonpanel.quality import queries as quality
from carbonpanel.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, models, quality, plans, analytics, estimation, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

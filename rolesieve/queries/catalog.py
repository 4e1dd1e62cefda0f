"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rolesieve.queries import (
    archive,
    batches,
    domain,
    features,
    labels,
    models,
    pools,
    predictions,
)

_MODULES = (archive, pools, domain, batches, labels, features, models, predictions)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions that match the query signature, keyed by name."""
    signature = inspect.signature(pools.pool_funnel)
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and inspect.signature(function) == signature
    }

"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill.plans import (
    customers,
    loading,
    marts,
    monitoring,
    quality,
    questions,
    sales,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        loading,
        quality,
        marts,
        monitoring,
        sales,
        customers,
        questions,
        streams,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}

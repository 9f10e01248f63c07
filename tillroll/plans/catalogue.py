"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans import (
    analysis,
    classifiers,
    cleaning,
    customers,
    evaluation,
    forecasts,
    ingest,
    products,
    sales,
    segments,
    streams,
    updates,
)

_MODULES = (
    analysis,
    ingest,
    cleaning,
    sales,
    customers,
    segments,
    classifiers,
    evaluation,
    forecasts,
    products,
    updates,
    streams,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

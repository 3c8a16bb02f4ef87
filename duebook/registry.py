"""Registry of all library queries by name, used by the CLI."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

# Each public function in these modules is a query that takes (spark, data_dir, settings).
_QUERY_MODULES = (
    "duebook.plans.snapshot.queries",
    "duebook.plans.publishing.queries",
    "duebook.plans.ingest.queries",
    "duebook.plans.quality.queries",
    "duebook.plans.reports.queries",
    "duebook.plans.history.queries",
    "duebook.plans.accounting.queries",
    "duebook.plans.models.queries",
    "duebook.streaming.queries",
    "duebook.plans.snapshot.steps",
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(import_module(module)).items()
    if isfunction(member) and member.__module__ == module and not name.startswith("_")
}

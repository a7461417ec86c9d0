"""Registry that maps query names to query functions."""

from collections.abc import Callable
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame

from wattloom.plans import (
    averages,
    catalog,
    energy,
    exports,
    history,
    maintenance,
    models,
    quality,
    steps,
    streams,
)

_MODULES = (
    streams,
    exports,
    catalog,
    averages,
    history,
    maintenance,
    quality,
    energy,
    models,
    steps,
)


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules`, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Callable[..., DataFrame]] = collect_public_functions(*_MODULES)

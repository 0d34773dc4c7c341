"""Registry of built-in reports, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from tillwise.queries import (
    catalogue,
    customers,
    demand,
    interpretation,
    loading,
    merchandising,
    sales,
    segments,
)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


REPORTS = get_public_functions(
    loading,
    sales,
    customers,
    segments,
    interpretation,
    merchandising,
    demand,
    catalogue,
)

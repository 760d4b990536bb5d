"""Column-level building blocks: allele codes, normal tails, name aliases."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value.

    Pandas functions run in executor Python processes.  Registering their
    module with the serializer lets executors run them even where this
    package is not installed, as long as numpy and pandas are."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None and module_name in sys.modules:
        register(sys.modules[module_name])

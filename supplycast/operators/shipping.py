"""Serialize executor-side Python helpers together with the tasks that use them."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors need not have this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

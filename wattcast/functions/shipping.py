"""Make grouped pandas functions runnable on executors without installing the package.

PySpark pickles Python functions by reference to their module when that
module is importable on the driver. Executors that do not have this package
on their path could not load them. Registering a module for pickling by value
sends the functions (and the module-level helpers they call) along with the
task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise functions defined in ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Ship task-side modules to Python workers by value.

Functions that run inside Spark tasks live in small NumPy/Arrow-only modules.
Registering them for by-value pickling means executors need only NumPy and
PyArrow installed, not this package on their path.
"""

from __future__ import annotations


def ship_by_value(module) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)

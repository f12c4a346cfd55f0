"""Make this package's Python functions runnable on executors.

Functions handed to ``mapInPandas`` or the Python data source API are
serialized with cloudpickle. By default a function from an importable module
is sent by reference, so every executor would need this package installed.
Registering the defining modules for by-value pickling sends the code along
with the task instead, which works on any cluster with PySpark.
"""

from __future__ import annotations

import importlib

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(importlib.import_module(module_name))

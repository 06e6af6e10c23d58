"""Make Python functions that run inside tasks independent of the package install.

Functions handed to ``mapInArrow`` or ``applyInPandas`` are pickled by value,
so executors need neither this package on their path nor ``--py-files``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

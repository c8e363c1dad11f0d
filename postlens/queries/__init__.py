"""Entry points that run each job and report on an archive, as functions of ``(spark, data_dir)``.

``data_dir`` is read-only and holds the tables listed in ``sources.archive``. A query that writes
output gets a new storage root in the session's shared folder.

Queries that can be expressed in plain SQL have an equivalent ``<name>.sql`` file next to them; see
``specifications``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return the public functions of all subpackages, keyed by name."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module_info.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(
            importlib.import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }

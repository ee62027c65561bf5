"""Discover the package's jobs and streams and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming
from tallyhouse.streaming.runner import Stream


def _public_functions() -> Iterator[Callable]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    yield function


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs by name: public functions whose first parameters are ``(spark, source_dir)``."""
    return {
        function.__name__: function
        for function in _public_functions()
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


def streams() -> dict[str, Callable[..., Stream]]:
    """Return the stream factories by name. Each takes a warehouse, then parameters named after its lookup tables."""
    return {
        function.__name__.removesuffix("_stream"): function
        for function in _public_functions()
        if function.__name__.endswith("_stream")
    }

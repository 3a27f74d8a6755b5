"""Discover the library's queries, jobs, models and streams as named CLI commands."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wardtally import jobs, models, plans, streaming


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all commands for hospital records, keyed by name."""
    commands = {}
    for package in (jobs, plans, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            commands.update(
                get_module_commands(importlib.import_module(module_info.name))
            )
    return commands


def get_module_commands(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's public functions whose parameters start with ``(spark, data_dir)``."""
    return {
        name: member
        for name, member in vars(module).items()
        if not name.startswith("_") and _is_command(member, module.__name__)
    }


def _is_command(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]

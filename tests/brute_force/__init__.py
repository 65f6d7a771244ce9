"""Slow and obvious versions of the queries, in plain Python. They share no code with the library.

A function marked with :func:`expects` takes a :class:`Tables` and returns the rows that the query of the
same name must return.
"""

from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

import pyarrow.parquet as pq

ROLES = [
    "director",
    "producer",
    "screenplay",
    "writer",
    "story",
    "music",
    "cinematography",
    "editing",
]
ROLE_SCHEMA = ", ".join(f"{role} string" for role in ROLES)

_EXPECTATIONS: dict[str, tuple[str, Callable]] = {}


class Tables:
    """The tables of one folder, as lists of dicts."""

    def __init__(self, folder: str | Path) -> None:
        self.folder = str(folder)

    def __getitem__(self, name: str) -> list[dict]:
        return _read_rows(f"{self.folder}/{name}.parquet")


@cache
def _read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def register_expectation(schema: str) -> Callable:
    """Register a function as the expectation for a query whose result has ``schema``."""

    def register(function: Callable) -> Callable:
        remembered = cache(lambda tables: list(function(tables)))
        _EXPECTATIONS[function.__name__] = (schema, remembered)
        return remembered

    return register


def get_expectations() -> dict[str, tuple[str, Callable]]:
    """The schema and the expected rows of every query that has one exact result, by name."""
    for module in ("files", "pages", "catalogue", "searches"):
        import_module(f"{__name__}.{module}")
    return _EXPECTATIONS

"""DuckDB statements that state what several queries return.

Each ``<query>.sql`` file sits beside the module that implements the query and
describes its result over the input tables registered as views under their own
names. The test suite runs them in DuckDB and compares with the Spark result;
the library itself never executes them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("crosstally.operators", "crosstally.plans", "crosstally.sources", "crosstally.streaming")


def _files():
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                yield entry


def names() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    return sorted(entry.name[:-4] for entry in _files())


def statement(name: str) -> str:
    for entry in _files():
        if entry.name == f"{name}.sql":
            return entry.read_text()
    raise KeyError(name)

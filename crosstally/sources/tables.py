"""Access to the input tables of one deployment.

A :class:`Tables` object resolves a logical table name to a DataFrame read with
its declared schema. Jobs accept either a ``Tables`` or a ``(spark, path)``
pair, so the same function serves a scheduled run over a folder of Parquet
tables and a test over a handful of hand-built rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crosstally.sources.schemas import TABLES


class Tables:
    """Lazily read input tables, one scan per table and session."""

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def path_of(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not supplied and no root folder is set")
        base = os.path.join(self.root, name)
        return base if os.path.isdir(base) and not os.path.exists(base + ".parquet") else base + ".parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = TABLES[name]
            self._frames[name] = self.spark.read.schema(schema).parquet(self.path_of(name))
        return self._frames[name]

    def derived(self, key: str, build) -> DataFrame:
        """A frame derived from these tables, built once so every plan that uses it shares one subtree."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def known(self, key: str) -> DataFrame | None:
        """The frame that :meth:`derived` keeps under ``key``, if there is one."""
        return self._derived.get(key)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of this set with some tables swapped for other frames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


def tables_of(source, path: str | None = None) -> Tables:
    """Accept a Tables object, or a SparkSession plus the folder holding the tables."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, SparkSession):
        if path is None:
            raise ValueError("a folder of tables is needed with a SparkSession")
        return Tables(source, path)
    raise TypeError(f"expected Tables or SparkSession, got {type(source).__name__}")


def exact_names_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which column names that differ only in case are different columns.

    The given session keeps its own setting.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.caseSensitive", True)
    return own

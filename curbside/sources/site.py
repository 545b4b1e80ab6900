"""The interface between an incremental job and its runtime environment."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from curbside.warehouse import Warehouse


class Environment(Protocol):
    """A warehouse and its input tables: either a live deployment or an export replay."""

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that stores the raw and output tables."""

    def table(self, name: str) -> DataFrame:
        """Read the current snapshot of an input table."""

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream, starting with its existing rows."""

"""Readers for an export: a directory that stores each input table as ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbside.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class DimensionTables:
    """The truck, franchise, location and menu dimensions used to enrich orders."""

    truck: DataFrame
    franchise: DataFrame
    truck_location: DataFrame
    menu: DataFrame

    @classmethod
    def read(cls, reader: Callable[[str], DataFrame]) -> DimensionTables:
        return cls(
            reader("truck"),
            reader("franchise"),
            reader("truck_location"),
            reader("menu"),
        )


@dataclass(frozen=True)
class WeatherTables:
    """The weather provider's tables and the city dimension that maps country codes to names."""

    history_day: DataFrame
    postal_codes: DataFrame
    country_city: DataFrame

    @classmethod
    def read(cls, reader: Callable[[str], DataFrame]) -> WeatherTables:
        return cls(
            reader("history_day"), reader("postal_codes"), reader("country_city")
        )


@dataclass(frozen=True)
class Export:
    """Read-only access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, picking up new files if the table is a directory."""
        # The braces turn the path into a glob; otherwise a file stream can't read a single file.
        path_glob = f"{self.folder}/{{{name}.parquet}}"
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(path_glob)

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def masters(self) -> DimensionTables:
        return DimensionTables.read(self.table)

    def weather(self) -> WeatherTables:
        return WeatherTables.read(self.table)

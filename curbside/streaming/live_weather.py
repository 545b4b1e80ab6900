"""Daily city weather, incrementally aggregated from the provider's stream of readings.

The table stores running sums per city and day, so it accepts arbitrarily late readings. A stateful
streaming aggregation could do the same, but it runs without adaptive query execution and so can't
split partitions skewed by a postal code.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from curbside.operators.merge import MergeRule
from curbside.plans.weather import (
    CITY_DAY_KEYS,
    READING_COLUMNS,
    WEATHER_COLUMNS,
    compute_weather_totals,
    with_means,
)
from curbside.sources.export import Export, WeatherTables
from curbside.sources.replay import Replay
from curbside.sources.schemas import BIGINT, DATE, MEASURE, TEXT, columns
from curbside.sources.site import Environment
from curbside.streaming.runner import LiveTable, for_each_batch, replay_into
from curbside.tables.keyed import KeyedTable, TableSpec
from curbside.tables.table import BatchId
from curbside.warehouse import ANALYTICS

_SUM_COLUMN_TYPES = {
    **dict.fromkeys(("temperatures", "rainfalls"), BIGINT),
    **dict.fromkeys(("fahrenheit", "inches", "millimeters"), DecimalType(38, 4)),
}
_INCREMENT_EXPRESSIONS = {
    c: f"zeroifnull(stored.{c}) + zeroifnull(source.{c})"
    for c in ("reading_count", *_SUM_COLUMN_TYPES)
}
_ADD_READINGS_RULE = MergeRule(
    update={**_INCREMENT_EXPRESSIONS, "wind": "greatest(stored.wind, source.wind)"}
)

CITY_WEATHER_LAYOUT = TableSpec(
    columns(
        date=DATE,
        city_name=TEXT,
        country_desc=TEXT,
        **dict.fromkeys(WEATHER_COLUMNS, DecimalType(18, 2)),
        reading_count=BIGINT,
        **_SUM_COLUMN_TYPES,
        wind=MEASURE,
    ),
    keys=CITY_DAY_KEYS,
    cluster_by=CITY_DAY_KEYS,
    internal=(*_SUM_COLUMN_TYPES, "wind"),
)


def track_weather(
    readings_df: DataFrame, weather_tables: WeatherTables, table: KeyedTable
) -> DataStreamWriter:
    """Return a writer that upserts the daily city aggregates affected by ``readings_df``."""

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        totals_df = compute_weather_totals(
            replace(weather_tables, history_day=batch_df)
        )
        table.merge(totals_df, _ADD_READINGS_RULE, batch_id, describe=with_means)

    return for_each_batch(
        readings_df.select(*READING_COLUMNS), table, "readings", upsert_batch
    )


def live_city_weather(site: Environment) -> LiveTable:
    """Build the live table of daily weather per city, with a running count of readings."""
    table = site.warehouse.keyed_table(ANALYTICS, "city_weather", CITY_WEATHER_LAYOUT)
    writer = track_weather(
        site.stream("history_day"), WeatherTables.read(site.table), table
    )
    return LiveTable(writer, table.read)


def stream_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two loads with a restart in between and return the daily city weather."""
    replay = Replay.in_two(
        Export(spark, data_dir), ["history_day"], by="date_valid_std"
    )
    return replay_into(live_city_weather, replay)

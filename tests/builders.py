"""Builders for small test tables. Columns omitted from a record default to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from curbside.sources.export import DimensionTables, WeatherTables
from curbside.sources.schemas import SCHEMAS
from curbside.tables.table import Table
from curbside.warehouse import RAW_POS, Warehouse

Record = Mapping[str, Any]

_DEFAULT_LANDED_AT = "2021-05-01 13:00"
_PARSERS = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}

# A fictional chain with two trucks in two cities; only the first city has weather data.
LOOKUP_TABLES: dict[str, list[Record]] = {
    "truck": [
        {
            "truck_id": 1,
            "primary_city": "Alby",
            "country": "Norland",
            "franchise_id": 1,
        },
        {
            "truck_id": 2,
            "primary_city": "Brin",
            "country": "Norland",
            "franchise_id": 1,
        },
    ],
    "franchise": [{"franchise_id": 1, "first_name": "Test", "last_name": "Owner"}],
    "truck_location": [{"location_id": 1, "city_id": 1}],
    "menu": [{"menu_item_id": 1, "menu_type": "Soup", "menu_item_name": "Broth"}],
    "country_city": [
        {
            "country_id": 1,
            "country": "Norland",
            "iso_country": "QN",
            "city_id": 1,
            "city": "Alby",
        }
    ],
    "postal_codes": [{"postal_code": "01", "city_name": "Alby", "country": "QN"}],
}


def make_order_line(
    line_id: int, order_id: int | None, landed_at: Any = _DEFAULT_LANDED_AT, **overrides
) -> Record:
    base_fields = {
        "order_detail_id": line_id,
        "order_id": order_id,
        "landed_at": landed_at,
    }
    return {**base_fields, "menu_item_id": 1, "price": 10, **overrides}


def make_order_header(
    order_id: int, landed_at: Any = _DEFAULT_LANDED_AT, **overrides
) -> Record:
    defaults = {
        "truck_id": 1,
        "location_id": 1,
        "order_ts": "2021-05-01 12:00",
        "order_total": 10,
    }
    return {"order_id": order_id, "landed_at": landed_at, **defaults, **overrides}


def make_weather_reading(
    day: Any = "2021-05-01",
    fahrenheit: Any = 50,
    precipitation_in: Any = 0,
    **overrides,
) -> Record:
    location = {"postal_code": "01", "city_name": "Alby", "country": "QN"}
    measures = {
        "avg_temperature_air_2m_f": fahrenheit,
        "tot_precipitation_in": precipitation_in,
    }
    return {**location, "date_valid_std": day, **measures, **overrides}


def make_arrow_table(schema: StructType, records: Iterable[Record]) -> pa.Table:
    parsers = {field.name: _PARSERS.get(type(field.dataType)) for field in schema}
    parsed_records = [
        {
            name: (
                parsers[name](str(value))
                if parsers[name] and value is not None
                else value
            )
            for name, value in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(parsed_records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def table(spark: SparkSession, name: str, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS[name], records), SCHEMAS[name]
    )


def masters(spark: SparkSession, **overrides: Sequence[Record]) -> DimensionTables:
    return DimensionTables.read(
        lambda name: table(spark, name, {**LOOKUP_TABLES, **overrides}[name])
    )


def weather(
    spark: SparkSession, *readings: Record, **overrides: Sequence[Record]
) -> WeatherTables:
    tables = {**LOOKUP_TABLES, "history_day": readings, **overrides}
    return WeatherTables.read(lambda name: table(spark, name, tables[name]))


def write_export(folder: Path, **tables: Sequence[Record]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_raw_table(warehouse: Warehouse, name: str) -> Table:
    """Create an empty raw-layer table for the named input table."""
    raw_table = warehouse.table(RAW_POS, name)
    raw_table.create(SCHEMAS[name])
    return raw_table


def append_records(raw_table: Table, *records: Record) -> None:
    """Append ``records`` to the table as a single file."""
    df = raw_table.spark.createDataFrame(
        make_arrow_table(raw_table.schema, records), raw_table.schema
    )
    raw_table.append(df.coalesce(1))

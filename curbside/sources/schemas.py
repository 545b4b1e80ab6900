"""Schemas of the input tables.

Reading with a declared schema saves a pass over the Parquet footers, and file streams require one.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MEASURE = DecimalType(18, 4)


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _min_avg_max_columns(*measures: str) -> list[str]:
    return [
        f"{stat}_{measure}" for measure in measures for stat in ("min", "avg", "max")
    ]


def _wind_columns(height: str) -> list[str]:
    return [
        *_min_avg_max_columns(f"wind_speed_{height}_mph"),
        f"avg_wind_direction_{height}_deg",
    ]


# The weather provider's daily measures, in source column order. Each name has a unit suffix.
WEATHER_MEASURES = (
    *_min_avg_max_columns(
        "temperature_air_2m_f",
        "temperature_wetbulb_2m_f",
        "temperature_dewpoint_2m_f",
        "temperature_feelslike_2m_f",
        "temperature_windchill_2m_f",
        "temperature_heatindex_2m_f",
        "humidity_relative_2m_pct",
        "humidity_specific_2m_gpkg",
        "pressure_2m_mb",
        "pressure_tendency_2m_mb",
        "pressure_mean_sea_level_mb",
    ),
    *_wind_columns("10m"),
    *_wind_columns("80m"),
    *_wind_columns("100m"),
    "tot_precipitation_in",
    "tot_snowfall_in",
    "tot_snowdepth_in",
    *_min_avg_max_columns("cloud_cover_tot_pct", "radiation_solar_total_wpm2"),
    "tot_radiation_solar_total_wpm2",
)

SCHEMAS = {
    "order_detail": columns(
        order_detail_id=BIGINT,
        line_number=INT,
        menu_item_id=BIGINT,
        quantity=INT,
        unit_price=MONEY,
        price=MONEY,
        order_id=BIGINT,
        landed_at=TIMESTAMP_NTZ,
    ),
    "order_header": columns(
        order_id=BIGINT,
        truck_id=BIGINT,
        order_ts=TIMESTAMP_NTZ,
        order_amount=MONEY,
        order_tax_amount=MONEY,
        order_discount_amount=MONEY,
        location_id=BIGINT,
        order_total=MONEY,
        customer_id=BIGINT,
        landed_at=TIMESTAMP_NTZ,
    ),
    "truck": columns(
        truck_id=BIGINT,
        primary_city=TEXT,
        region=TEXT,
        country=TEXT,
        franchise_flag=INT,
        franchise_id=BIGINT,
    ),
    "franchise": columns(franchise_id=BIGINT, first_name=TEXT, last_name=TEXT),
    "menu": columns(
        menu_item_id=BIGINT, truck_brand_name=TEXT, menu_type=TEXT, menu_item_name=TEXT
    ),
    "truck_location": columns(location_id=BIGINT, location_name=TEXT, city_id=BIGINT),
    "country_city": columns(
        country_id=BIGINT,
        country=TEXT,
        iso_currency=TEXT,
        iso_country=TEXT,
        city_id=BIGINT,
        city=TEXT,
        city_population=BIGINT,
    ),
    "customer_loyalty": columns(
        customer_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        city=TEXT,
        country=TEXT,
        postal_code=TEXT,
        sign_up_date=DATE,
        e_mail=TEXT,
        phone_number=TEXT,
        notes=TEXT,
    ),
    "postal_codes": columns(postal_code=TEXT, city_name=TEXT, country=TEXT),
    "history_day": columns(
        postal_code=TEXT,
        city_name=TEXT,
        country=TEXT,
        date_valid_std=DATE,
        doy_std=INT,
        **dict.fromkeys(WEATHER_MEASURES, MEASURE),
    ),
    "task_history": columns(
        run_id=BIGINT,
        root_run_id=BIGINT,
        parent_run_id=BIGINT,
        task_name=TEXT,
        state=TEXT,
        scheduled_time=TIMESTAMP_NTZ,
        started_at=TIMESTAMP_NTZ,
        completed_at=TIMESTAMP_NTZ,
        rows_in=BIGINT,
        rows_out=BIGINT,
        batch_id=BIGINT,
    ),
    "query_history": columns(
        query_id=BIGINT,
        run_id=BIGINT,
        query_type=TEXT,
        query_text=TEXT,
        user_name=TEXT,
        execution_status=TEXT,
        start_time=TIMESTAMP_NTZ,
        end_time=TIMESTAMP_NTZ,
        bytes_scanned=BIGINT,
    ),
}

# Primary key column of each dimension table.
DIMENSION_KEYS = {
    "truck": "truck_id",
    "franchise": "franchise_id",
    "menu": "menu_item_id",
    "truck_location": "location_id",
    "country_city": "city_id",
}
# Updates to dimension records. Columns that don't belong to a row's dimension are null.
SCHEMAS["list_update"] = columns(
    list_name=TEXT,
    landed_at=TIMESTAMP_NTZ,
    **{
        field.name: field.dataType for name in DIMENSION_KEYS for field in SCHEMAS[name]
    },
)

# Tables that are copied into the warehouse. Weather and log tables are read in place.
RAW_TABLE_NAMES = (
    "order_detail",
    "order_header",
    "truck",
    "franchise",
    "truck_location",
    "menu",
    "country_city",
    "customer_loyalty",
)

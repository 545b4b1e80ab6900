"""Registry of the tables maintained by streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from curbside.sources.site import Environment
from curbside.streaming.bounded_join import live_joined_lines
from curbside.streaming.hourly_orders import live_hourly_orders
from curbside.streaming.line_ingest import live_distinct_lines
from curbside.streaming.live_weather import live_city_weather
from curbside.streaming.runner import LiveTable
from curbside.streaming.shifts import live_truck_shifts
from curbside.streaming.silent_trucks import live_silent_trucks
from curbside.streaming.takings import live_city_takings
from curbside.streaming.task_failures import live_task_failures

LIVE_TABLES: dict[str, Callable[[Environment], LiveTable]] = {
    "city_takings": live_city_takings,
    "city_weather": live_city_weather,
    "distinct_lines": live_distinct_lines,
    "hourly_orders": live_hourly_orders,
    "joined_lines": live_joined_lines,
    "silent_trucks": live_silent_trucks,
    "task_failures": live_task_failures,
    "truck_shifts": live_truck_shifts,
}

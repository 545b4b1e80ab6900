"""Carrying corrected list entries and withdrawn loads into the stored orders and metrics.

The view's change stream only brings rows that are new. A revision can also change a stored line,
make it fall back to an older version or remove it, so the lines that it touches are worked out
again from their raw rows. That can be repeated without harm, so progress is recorded last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.jobs.corrections import update_weather_for_days
from curbside.jobs.outcome import BeginCallback
from curbside.operators.latest import latest
from curbside.operators.merge import MergeRule
from curbside.operators.narrowing import KeyFilter
from curbside.operators.sieve import BitmapFilter
from curbside.plans.orders import (
    FLAT_COLUMNS,
    LANDED_COLUMNS,
    get_current_lines,
    describe,
)
from curbside.plans.weather import CITY_KEYS
from curbside.session import Materializer, cached, run_concurrently, interim
from curbside.sources.export import DimensionTables, WeatherTables
from curbside.sources.replay import ORDER_TABLES
from curbside.sources.schemas import DIMENSION_KEYS, SCHEMAS
from curbside.streaming.view_changes import ViewChanges
from curbside.tables.keyed import KeyedTable
from curbside.tables.table import BatchId, Table
from curbside.tables.versions import Version, VersionLog
from curbside.warehouse import HARMONIZED, RAW_POS, Warehouse

# The columns of each list that matter to an order line.
_USED_COLUMNS = {
    **{name: SCHEMAS[name].names for name in ("truck", "franchise", "menu")},
    "truck_location": ["location_id"],
}
_REPROCESS_MERGE_RULE = MergeRule(
    update_if=" OR ".join(
        f"source.{name} IS DISTINCT FROM stored.{name}"
        for name in FLAT_COLUMNS + LANDED_COLUMNS
    ),
)


@dataclass(frozen=True)
class Revisions:
    """What has happened to some raw tables since a job last looked, as of their ``present`` state.

    The state of a list is its version, and that of an order table its withdrawn versions.
    """

    warehouse: Warehouse
    progress: VersionLog
    present: Mapping[str, Any]

    @classmethod
    def of_orders(cls, warehouse: Warehouse) -> Revisions:
        return cls._open(warehouse, "order_revisions", [*_USED_COLUMNS, *ORDER_TABLES])

    @classmethod
    def of_cities(cls, warehouse: Warehouse) -> Revisions:
        return cls._open(warehouse, "city_revisions", ["country_city"])

    @classmethod
    def _open(cls, warehouse: Warehouse, job: str, names: Sequence[str]) -> Revisions:
        present = {
            name: table.withdrawn() if name in ORDER_TABLES else table.version().number
            for name in names
            if (table := warehouse.table(RAW_POS, name)).exists()
        }
        progress = warehouse.log(HARMONIZED, job)
        if progress.latest() is None:
            progress.publish(progress.draft(), 0, present)
        return cls(warehouse, progress, present)

    def pending(self) -> dict[str, DataFrame]:
        """Per revised table, its withdrawn rows, or its restaged entries that say something new."""
        seen, rows = self.progress.latest().note, {}
        for name in seen.keys() & self.present.keys():
            table = self.warehouse.table(RAW_POS, name)
            before = seen[name]
            now = self.present[name]
            if before == now:
                continue
            if name in ORDER_TABLES:
                rows[name] = table.written_by(set(now) - set(before))
            elif used := _USED_COLUMNS.get(name):
                known = table.read_latest(DIMENSION_KEYS[name], before)
                rows[name] = (
                    table.appended(before, now)
                    .select(used)
                    .subtract(known.select(used))
                )
            else:
                rows[name] = table.appended(before, now)
        return rows

    def mark_done(self) -> None:
        number = self.progress.latest().number + 1
        self.progress.publish(self.progress.draft(), number, dict(self.present))


def apply_master_data_updates(warehouse: Warehouse, updates: Table) -> None:
    """Give each list the latest arrived update of the ids that new rows of ``updates`` name.

    Rows for other lists and rows without an id are ignored.
    """
    loaded = updates.version().number

    def update(name: str) -> None:
        entries = warehouse.table(RAW_POS, name)
        key = DIMENSION_KEYS[name]
        applied = entries.version().note["batches"].get("updates", {}).get("number", 0)
        if applied < loaded:
            own = F.col("list_name") == name
            named = updates.appended(applied, loaded).filter(own)
            versions = updates.read(loaded).filter(own).join(named, key, "left_semi")
            entries.append(latest(versions, key), BatchId("updates", loaded))

    run_concurrently(warehouse.spark, update, DIMENSION_KEYS)


def reprocess_orders(
    revisions: Revisions, changes: ViewChanges, orders: KeyedTable, begin: BeginCallback
) -> tuple[int, int]:
    """Apply the pending revisions to ``orders``; returns the rows consumed and written."""
    if not (pending := revisions.pending()):
        return 0, 0
    consumed, written = changes.position(), 0
    with interim(orders.spark) as store:
        revised = dict(
            zip(pending, run_concurrently(orders.spark, store, pending.values()))
        )
        if count := sum(
            run_concurrently(orders.spark, lambda rows: rows.count(), revised.values())
        ):
            begin()
            lines = changes.lines.read(consumed.lines)
            headers = changes.headers.read(consumed.headers)
            version = reprocess_lines(orders, lines, headers, changes.masters, revised)
            written = sum(version.note["written"].values())
    revisions.mark_done()
    return count, written


def reprocess_lines(
    orders: KeyedTable,
    lines: DataFrame,
    headers: DataFrame,
    masters: DimensionTables,
    revised: Mapping[str, DataFrame],
) -> Version:
    """Work out again the lines that the ``revised`` rows of some of the view's tables touch.

    Finding them reads only id columns, and only their own rows are joined and written. Lines that
    have no joined row left are deleted by id, so only the others are sorted whole to be compared.
    """
    with interim(orders.spark) as store:
        ids = _find_affected_lines(lines, headers, masters, revised, store)
        touched = KeyFilter.of(ids, "order_detail_id", store)
        versions = store(_prefilter_by_keys(touched, lines))
        their_headers = _prefilter_by_keys(
            KeyFilter.of(versions, "order_id", store), headers
        )
        current = get_current_lines(versions, their_headers, masters)
        details = partial(describe, masters=masters)
        with cached(touched.keys.join(current, "order_detail_id")) as remaining:
            gone = touched.without(remaining, store)
            remove = None if gone.keys.isEmpty() else gone.narrow
            return orders.merge(
                remaining, _REPROCESS_MERGE_RULE, describe=details, remove=remove
            )


def _prefilter_by_keys(wanted: KeyFilter, rows: DataFrame) -> DataFrame:
    """All rows of the ``wanted`` keys. Many are only sifted, as later joins drop any others."""
    return wanted.roughly(rows) if wanted.can_sift(rows) else wanted.narrow(rows)


def _find_affected_lines(
    lines: DataFrame,
    headers: DataFrame,
    masters: DimensionTables,
    revised: Mapping[str, DataFrame],
    store: Materializer,
) -> DataFrame:
    """Follow the view's joins backwards, from owners to trucks to orders to lines."""
    touched = {name: [rows] for name, rows in revised.items()}
    for source, key, target, rows in [
        ("franchise", "franchise_id", "truck", masters.truck),
        ("truck", "truck_id", "order_header", headers),
        ("truck_location", "location_id", "order_header", headers),
        ("order_header", "order_id", "order_detail", lines),
        ("menu", "menu_item_id", "order_detail", lines),
    ]:
        if source in touched:
            ids = store(_ids(touched[source], key).distinct())
            near = (
                BitmapFilter.of(ids, key).candidates(rows)
                if source in ORDER_TABLES
                else rows
            )
            touched.setdefault(target, []).append(near.join(ids, key, "left_semi"))
    return _ids(touched["order_detail"], "order_detail_id")


def _ids(parts: Sequence[DataFrame], key: str) -> DataFrame:
    return reduce(DataFrame.union, (rows.select(key) for rows in parts))


def reprocess_weather(
    revisions: Revisions,
    weather: WeatherTables,
    metrics: KeyedTable,
    begin: BeginCallback,
) -> tuple[int, int]:
    """Renew the weather under every name that a restaged city has or had."""
    if (restaged := revisions.pending().get("country_city")) is None:
        return 0, 0
    written = 0
    if count := restaged.count():
        begin()
        editions = revisions.warehouse.table(RAW_POS, "country_city").read()
        names = editions.join(restaged, "city_id", "left_semi").select(
            "city", "country"
        )
        cities = weather.country_city.join(names, names.columns, "left_semi")
        days = metrics.read().join(names.toDF(*CITY_KEYS), [*CITY_KEYS], "left_semi")
        their_weather = WeatherTables(weather.history_day, weather.postal_codes, cities)
        written = sum(
            update_weather_for_days(metrics, days, their_weather)
            .note["written"]
            .values()
        )
    revisions.mark_done()
    return count, written

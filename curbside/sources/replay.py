"""Replay an export as a sequence of loads to backfill or test the incremental jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from curbside.session import run_concurrently
from curbside.sources.export import Export
from curbside.sources.schemas import SCHEMAS
from curbside.tables.table import Table
from curbside.warehouse import RAW_POS, Warehouse

ORDER_TABLES = ("order_detail", "order_header")
# End of the initial bulk load. Data from this time onward is loaded incrementally.
CUTOVER = datetime(2022, 1, 1)
CUTOVER_SQL = f"TIMESTAMP '{CUTOVER}'"


class Replay:
    """Incrementally appends an export's rows, unchanged, to tables in a scratch ``warehouse``.

    ``predicates`` holds one SQL predicate per load; each row must match exactly one of them.
    """

    def __init__(
        self, export: Export, table_names: Sequence[str], predicates: Sequence[str]
    ):
        self.export = export
        self.warehouse = Warehouse.scratch(export.spark)
        self._tables = table_names
        self._remaining = enumerate(predicates, start=1)
        for name in table_names:
            self._landing(name).create(SCHEMAS[name])

    @classmethod
    def in_two(
        cls,
        export: Export,
        table_names: Sequence[str] = ORDER_TABLES,
        by: str = "landed_at",
        cutover: datetime = CUTOVER,
    ) -> Replay:
        """Create a replay with two loads: the rows before ``cutover``, then the rest."""
        before_cutover = f"{by} < TIMESTAMP_NTZ '{cutover}'"
        return cls(export, table_names, [before_cutover, f"NOT ({before_cutover})"])

    @classmethod
    def by_year(
        cls, export: Export, table_names: Sequence[str] = ORDER_TABLES
    ) -> Replay:
        """Create a replay with one load per ``landed_at`` year."""
        return cls(
            export,
            table_names,
            list(
                build_yearly_load_predicates(*map(export.table, table_names)).values()
            ),
        )

    def table(self, name: str) -> DataFrame:
        """Read the rows loaded so far for a replayed table, or the full export for other tables."""
        return (
            self._landing(name).read()
            if name in self._tables
            else self.export.table(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a replayed table as a file stream."""
        return self._landing(name).stream()

    def loads(self) -> Iterator[int]:
        """Apply one load per iteration, oldest first, and yield its number."""
        for load_number, predicate in self._remaining:
            self._land(predicate)
            yield load_number

    def _landing(self, name: str) -> Table:
        return self.warehouse.table(RAW_POS, name)

    def _land(self, predicate: str) -> None:
        def append_load(name: str) -> None:
            self._landing(name).append(self.export.table(name).filter(predicate))

        run_concurrently(self.export.spark, append_load, self._tables)


def build_yearly_load_predicates(*dfs: DataFrame) -> dict[int, str]:
    """Return a SQL predicate for each ``landed_at`` year in ``dfs``, oldest first."""
    years_df = reduce(DataFrame.union, (df.selectExpr("year(landed_at)") for df in dfs))
    return {
        year: f"year(landed_at) = {year}"
        for (year,) in sorted(years_df.distinct().collect())
    }

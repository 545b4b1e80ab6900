"""Merge-on-read upserts with a change log, on plain Parquet.

``MERGE INTO`` requires a table format that Spark doesn't bundle, and rewriting partitions is
impractical when each load corrects a few rows in every past month. A merge is therefore a join
whose result is appended, and the appended rows serve as both change log and table data::

    table = (rows of the last full write + subsequent changes) ANTI JOIN tombstones

A tombstone records the key of a row that was replaced by an update or delete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from curbside.operators.columns import cast_to_schema, align_to_schema, quoted
from curbside.operators.merge import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    UPDATE,
    UPSERT,
    MergeRule,
    compute_merge_changes,
    build_key_match_sql,
)
from curbside.operators.narrowing import SEARCHABLE_TYPES, KeyFilter
from curbside.operators.sieve import MIN_KEYS, BitmapFilter
from curbside.session import cached, interim
from curbside.sources.schemas import INT, TEXT, columns
from curbside.tables.table import (
    ROW_COUNT_KEY,
    VERSION_COLUMN,
    BatchId,
    VersionedTable,
    write_parquet,
)
from curbside.tables.versions import Version, VersionLog

AUDIT_COLUMN = "meta_updated_at"
# Change log column with the 1-based number of the writer run that made the change.
RUN_COLUMN = "meta_run"
# Compact a table once its ratio of replaced rows to current rows exceeds this threshold.
COMPACTION_RATIO = 0.25
# Also compact after this many merges (a week of hourly runs) to limit the number of directories.
COMPACTION_MERGES = 168

_CHANGES, _REPLACED = "changes", "replaced"

Transform = Callable[[DataFrame], DataFrame]
# A pair of stored rows and the source rows that may match them.
MergeInputs = tuple[DataFrame, DataFrame]


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows would modify one stored row. The table is left unchanged."""


@dataclass(frozen=True)
class TableSpec:
    """Schema, merge keys and storage layout of a keyed table.

    Attributes:
        schema: Table schema, excluding the audit column added to every keyed table.
        keys: Merge keys that match source rows to stored rows; rows that share a key are replaced
            together. The first ID, date or timestamp key is used to prune scans.
        cluster_by: Clustering columns. Rows are colocated by the first and sorted by all of them.
            Choose columns that both late corrections and queries filter on, usually a date.
        nulls_match: Whether keys are compared with null-safe equality.
        internal: Columns that the jobs need but that are hidden from readers.
        log_previous: Columns whose old value the change log records as ``previous_<name>``.
    """

    schema: StructType
    keys: tuple[str, ...]
    cluster_by: tuple[str, ...]
    nulls_match: bool = False
    internal: tuple[str, ...] = ()
    log_previous: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema]).add(AUDIT_COLUMN, TimestampType())

    @property
    def visible(self) -> list[str]:
        return [name for name in self.stored_schema.names if name not in self.internal]

    @property
    def change_details(self) -> StructType:
        """Schema of the change metadata: the change type and previous values."""
        previous_types = {
            f"previous_{name}": self.schema[name].dataType for name in self.log_previous
        }
        return columns(**{CHANGE_TYPE: TEXT}, **previous_types)

    @property
    def file_schema(self) -> StructType:
        """Schema of the change log. Rows from a full write have no change metadata."""
        lineage_schema = columns(**{VERSION_COLUMN: INT, RUN_COLUMN: INT})
        return StructType([*self.stored_schema, *lineage_schema, *self.change_details])

    @property
    def replaced_schema(self) -> StructType:
        """Tombstone schema: the keys, ``log_previous`` columns and ``replaced_in`` version."""
        fields = [
            field
            for field in self.schema
            if field.name in self.keys + self.log_previous
        ]
        return StructType(fields).add("replaced_in", INT)

    @property
    def is_replaced(self) -> str:
        """SQL predicate matching a ``stored`` row to a newer ``replaced`` tombstone for its key."""
        keys_match = build_key_match_sql(
            "stored", "replaced", self.keys, self.nulls_match
        )
        return f"{keys_match} AND stored.{VERSION_COLUMN} < replaced.replaced_in"

    @property
    def search_key(self) -> str | None:
        searchable_keys = (
            k
            for k in self.keys
            if isinstance(self.schema[k].dataType, SEARCHABLE_TYPES)
        )
        return next(searchable_keys, None)


class KeyedTable(VersionedTable):
    """A table that supports merges and keeps a change log. It is created on open if missing.

    Version metadata also lists the ``full_writes`` and counts rows ``replaced`` since the last one.
    """

    def __init__(self, log: VersionLog, layout: TableSpec):
        super().__init__(log)
        self.layout = layout
        self.create(layout.stored_schema)

    def read(self, version: int | None = None, by_key: bool = False) -> DataFrame:
        """Read a snapshot of ``version``, by default the latest. Later writes don't affect it.

        Set ``by_key`` to avoid a second file scan when all rows will be joined by key anyway.
        """
        df = self._current(self.version(version), mostly_stays=not by_key)
        return df.selectExpr(*map(quoted, self.layout.visible))

    def read_where(self, condition: str) -> DataFrame:
        """Read rows matching ``condition``, which may use only key and ``log_previous`` columns.

        The condition also filters the tombstones, so the cost doesn't grow with the table.
        """
        return self.read_part(lambda df: df.filter(condition))

    def read_part(self, row_filter: Transform) -> DataFrame:
        """Like :meth:`read_where`, but accept any filter on those columns, such as a semi join."""
        return self._current(self.version(), row_filter).selectExpr(
            *map(quoted, self.layout.visible)
        )

    def changes(self, version: int | None = None) -> DataFrame:
        """Read the change log for one version, or for all versions by default."""
        latest = self.version()
        requested_versions = range(latest.number + 1) if version is None else [version]
        merge_versions = sorted(
            set(requested_versions) - {0, *latest.note.get("full_writes", ())}
        )
        return self._scan(
            self._folders(_CHANGES, merge_versions), self.layout.file_schema
        )

    def change_stream(self) -> DataFrame:
        """Stream the change log from table creation. A merge is never split across batches."""
        reader = self.spark.readStream.schema(self.layout.file_schema)
        return reader.parquet(f"{self.log.published}/*/{_CHANGES}")

    def rebuild(self, df: DataFrame, describe: Transform = lambda df: df) -> Version:
        """Overwrite the table with ``df``. This is not recorded in the change log.

        ``describe`` adds derived columns after the last shuffle, as in :meth:`merge`.
        """
        return self._write_whole(
            self.version(), _add_audit_timestamp(self._clustered(df, describe))
        )

    def compact(self) -> Version:
        """Rewrite the current snapshot so that readers have no replaced rows to skip."""
        base = self.version()
        return self._write_whole(base, self._clustered(self._current(base)))

    def merge(
        self,
        source: DataFrame,
        rule: MergeRule = UPSERT,
        batch: BatchId | None = None,
        sum_cols: Sequence[str] = (),
        describe: Transform = lambda changes: changes,
        remove: Transform | None = None,
        **metadata: Any,
    ) -> Version:
        """Merge ``source`` into the table using ``rule``; an already applied ``batch`` is a no-op.

        Columns missing from the source keep their stored value. ``describe`` can add derived
        columns; it runs after the last shuffle, so they are never shuffled. In the new version's
        metadata, ``written`` counts rows by change type and ``tallies`` sums the source columns in
        ``sum_cols`` over those rows. Any extra ``metadata`` is committed with them.

        ``remove`` is a filter as in :meth:`read_part`. Matching stored rows are deleted in the same
        commit, without reading their other columns. ``source`` must not match those rows.
        """
        if applied_version := self.applied(batch):
            return applied_version
        base = self.version()
        if _needs_compaction(base):
            base = self.compact()
        layout = self.layout
        staging_dir = self.log.draft()
        change_types = (INSERT, UPDATE, DELETE)
        value_schema = StructType(
            [*layout.schema, *(source.schema[name] for name in sum_cols)]
        )
        change_schema = StructType([*value_schema, *layout.change_details])
        lineage = {
            VERSION_COLUMN: base.number + 1,
            RUN_COLUMN: batch and batch.number + 1,
        }

        def write_changes(changes: DataFrame) -> dict[str, int]:
            return write_parquet(
                _add_audit_timestamp(changes).withColumns(
                    {c: F.lit(n).cast(INT) for c, n in lineage.items()}
                ),
                f"{staging_dir}/{_CHANGES}",
                **{
                    change_type: f"count_if({CHANGE_TYPE} = '{change_type}')"
                    for change_type in change_types
                },
                **{name: f"zeroifnull(sum({name}))" for name in sum_cols},
            )

        with self._candidates(base, source) as merge_inputs:
            options = rule, layout.nulls_match, layout.log_previous
            change_dfs = (
                compute_merge_changes(*pair, layout.keys, value_schema.names, *options)
                for pair in merge_inputs
            )
            changes = reduce(DataFrame.union, change_dfs)
            metrics = write_changes(
                self._clustered(
                    changes, lambda df: cast_to_schema(describe(df), change_schema)
                )
            )
            (stored, _), *_ = merge_inputs
            self._list_replaced(staging_dir, stored, metrics[UPDATE] + metrics[DELETE])
        if remove:
            metrics[DELETE] += write_changes(
                align_to_schema(self._deletions(base, remove), change_schema)
            )[DELETE]
            # Each of these deletes maps to one stored row, so the tombstones need no deduplication.
            write_parquet(
                self._replaced_by(staging_dir, DELETE), f"{staging_dir}/{_REPLACED}"
            )
        return self._publish(
            base,
            staging_dir,
            batch,
            rows=base.note["rows"] + metrics[INSERT] - metrics[DELETE],
            replaced=base.note.get("replaced", 0) + metrics[UPDATE] + metrics[DELETE],
            written={change_type: metrics[change_type] for change_type in change_types},
            tallies={name: metrics[name] for name in sum_cols},
            **metadata,
        )

    def view_definitions(self, files_table: str) -> tuple[str, str]:
        """Return SQL view definitions equivalent to :meth:`read` and :meth:`changes`.

        ``files_table`` is a table over all of the data directories. The views reflect later merges
        and compactions, and only need to be recreated after a rebuild.
        """
        select_list = ", ".join(map(quoted, self.layout.visible))
        metadata_cols = [VERSION_COLUMN, RUN_COLUMN, *self.layout.change_details.names]
        metadata_select_list = ", ".join(map(quoted, metadata_cols))
        start_version = self.version().note["since"]

        def build_path_filter(subdir: str) -> str:
            return f"_metadata.file_path RLIKE '/{subdir}/[^/]+$'"

        snapshot_sql = f"""
            SELECT {select_list}
            FROM (SELECT * FROM {files_table}
                  WHERE {VERSION_COLUMN} >= {start_version} AND {CHANGE_TYPE} != '{DELETE}'
                     OR {VERSION_COLUMN} = {start_version} AND {CHANGE_TYPE} IS NULL) AS stored
            ANTI JOIN (SELECT * FROM {files_table}
                       WHERE {build_path_filter(_REPLACED)} AND replaced_in > {start_version}) AS replaced
              ON {self.layout.is_replaced}"""
        return (
            snapshot_sql,
            f"SELECT {metadata_select_list}, {select_list} FROM {files_table} WHERE {build_path_filter(_CHANGES)}",
        )

    @contextmanager
    def _candidates(
        self, base: Version, source: DataFrame
    ) -> Iterator[list[MergeInputs]]:
        """Yield merge inputs with the stored rows pruned to those that ``source`` may match.

        This avoids shuffling the rest of the table. For a large source, rows that are guaranteed
        to be new form a second input pair, which needs no join.
        """
        key = self.layout.search_key
        if key is None or not base.note["rows"]:
            yield [(self._current(base), source)]
            return
        with cached(source):
            # Spark has size statistics for cached data, so the keys need not be materialized again.
            source_filter = KeyFilter.of(source, key, store=lambda keys: keys)
            if not (
                source_filter.sieve
                and source_filter.can_sift(written := self._written(base))
            ):
                yield [
                    (
                        self._current(base, source_filter.narrow, mostly_stays=False),
                        source,
                    )
                ]
                return
            with interim(self.spark) as materializer:
                source_filter = replace(
                    source_filter, sieve=source_filter.sieve.stored(materializer)
                )
                stored = self._current(base, source_filter.roughly, mostly_stays=False)
                stored_filter = BitmapFilter.of(
                    source_filter.roughly(written), key
                ).stored(materializer)
                yield [
                    (stored, stored_filter.candidates(source)),
                    (stored.limit(0), stored_filter.others(source)),
                ]

    def _deletions(self, base: Version, remove: Transform) -> DataFrame:
        """Build delete records for rows matching ``remove``, rebalanced to avoid small files."""
        keys = self.layout.keys
        tracked_cols = self.layout.log_previous
        previous_cols = (
            F.col(quoted(name)).alias(f"previous_{name}") for name in tracked_cols
        )
        return (
            self._current(base, remove, mostly_stays=False)
            .select(
                *map(quoted, keys), F.lit(DELETE).alias(CHANGE_TYPE), *previous_cols
            )
            .hint("rebalance", *keys)
        )

    def _written(self, version: Version) -> DataFrame:
        """Scan the rows of ``version``, including replaced rows not yet removed by compaction."""
        full_write_versions, merge_versions = _get_active_versions(version)
        paths = self._folders(ROW_COUNT_KEY, full_write_versions) + self._folders(
            _CHANGES, merge_versions
        )
        df = self._scan(paths, self.layout.file_schema)
        return df.filter(f"{CHANGE_TYPE} IS DISTINCT FROM '{DELETE}'")

    def _current(
        self,
        version: Version,
        row_filter: Transform = lambda df: df,
        mostly_stays: bool = True,
    ) -> DataFrame:
        """Return the snapshot of ``version`` with all stored columns, filtered by ``row_filter``.

        With ``mostly_stays``, only potentially replaced rows are joined to a large tombstone set,
        so most rows avoid a shuffle. This has no benefit if the caller joins all rows by key.
        """
        df = row_filter(self._written(version))
        key = self.layout.search_key
        if not version.note.get("replaced"):
            return df
        paths = self._folders(_REPLACED, _get_active_versions(version)[1])
        tombstones = row_filter(self._scan(paths, self.layout.replaced_schema))
        if not mostly_stays or key is None or version.note["replaced"] < MIN_KEYS:
            return self._join_replaced(df, tombstones, "left_anti")
        bitmap_filter = BitmapFilter.of(tombstones, key)
        is_latest = F.col(VERSION_COLUMN) == version.number
        older_rows = df.filter(~is_latest)
        unreplaced_rows = self._join_replaced(
            bitmap_filter.candidates(older_rows), tombstones, "left_anti"
        )
        return (
            bitmap_filter.others(older_rows)
            .union(df.filter(is_latest))
            .union(unreplaced_rows)
        )

    def _join_replaced(
        self, stored: DataFrame, tombstones: DataFrame, how: str
    ) -> DataFrame:
        is_replaced = F.expr(self.layout.is_replaced)
        return stored.alias("stored").join(
            tombstones.alias("replaced"), is_replaced, how
        )

    def _write_whole(self, base: Version, df: DataFrame) -> Version:
        full_writes = [*base.note.get("full_writes", ()), base.number + 1]
        return self._store(
            base, [df], None, keep=False, full_writes=full_writes, replaced=0
        )

    def _list_replaced(
        self, staging_dir: str, stored: DataFrame, replacement_count: int
    ) -> None:
        """Write tombstones for the staged changes and check that no row is replaced twice."""
        tombstone_dir = f"{staging_dir}/{_REPLACED}"
        if not replacement_count:
            self.log.files.make_folder(tombstone_dir)
            return
        tombstones = self._replaced_by(staging_dir, UPDATE, DELETE)
        if (
            write_parquet(tombstones.distinct(), tombstone_dir)["rows"]
            == replacement_count
        ):
            return
        # Duplicate tombstones for a key are valid if the table holds as many rows with that key.
        if (
            self._join_replaced(stored, tombstones, "left_semi").count()
            < replacement_count
        ):
            raise AmbiguousMergeError(
                f"several source rows match one row of {self.log.root}"
            )

    def _replaced_by(self, staging_dir: str, *change_types: str) -> DataFrame:
        """Return one tombstone for each staged change of the given ``change_types``."""
        column_mapping = {name: f"previous_{name}" for name in self.layout.log_previous}
        column_mapping.update(
            {key: key for key in self.layout.keys}, replaced_in=VERSION_COLUMN
        )
        return (
            self._scan([f"{staging_dir}/{_CHANGES}"], self.layout.file_schema)
            .filter(F.col(CHANGE_TYPE).isin(*change_types))
            .selectExpr(
                *(
                    f"{quoted(old)} AS {quoted(new)}"
                    for new, old in column_mapping.items()
                )
            )
        )

    def _clustered(self, df: DataFrame, enrich: Transform = lambda df: df) -> DataFrame:
        """Rebalance and sort ``df`` by the clustering columns, then apply ``enrich``.

        Rebalancing splits skewed values across several files and coalesces rare ones. Tasks are
        sized by the shuffled data, so rows are sorted before ``enrich`` widens them. Spark
        eliminates the final sort unless ``enrich`` changes the ordering.
        """
        cluster_cols = self.layout.cluster_by
        available_cols = [name for name in cluster_cols if name in df.columns]
        sorted_df = df.hint("rebalance", cluster_cols[0]).sortWithinPartitions(
            *available_cols
        )
        # Without observe(), Spark would optimize away a sort that feeds directly into a join.
        return enrich(sorted_df.observe("sorted", F.count("*"))).sortWithinPartitions(
            *cluster_cols
        )


def _get_active_versions(version: Version) -> tuple[list[int], range]:
    """Return the version numbers of the last full write, if any, and of the merges after it."""
    last_full_write = version.note.get("full_writes", [])[-1:]
    return last_full_write, range(
        max(last_full_write, default=0) + 1, version.number + 1
    )


def _needs_compaction(version: Version) -> bool:
    exceeds_ratio = (
        version.note.get("replaced", 0) > COMPACTION_RATIO * version.note["rows"]
    )
    return exceeds_ratio or len(_get_active_versions(version)[1]) >= COMPACTION_MERGES


def _add_audit_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn(AUDIT_COLUMN, F.lit(datetime.now(UTC)))

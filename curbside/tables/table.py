"""Versioned Parquet tables with atomic, idempotent writes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.operators.columns import cast_to_schema
from curbside.tables.versions import Version, VersionLog

# Stores the version that wrote each row. Exposed in streams and change logs.
VERSION_COLUMN = "meta_version"
ROW_COUNT_KEY = "rows"
# The leading underscore hides the load manifest from recursive scans of the table directory.
_MANIFEST = "_load/files"
# Versions are retained forever, and Snappy compresses sequential IDs and timestamps poorly.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class BatchId:
    """Idempotency key used to detect replayed writes. Numbers must increase per writer."""

    writer: str
    number: int


class VersionedTable:
    """Base class for tables that commit each write as one version of a :class:`VersionLog`.

    Version metadata (``note``) holds the table ``schema``, the row count (``rows``), the first
    version in the snapshot (``since``), this version's write counts (``written``) and the last
    batch committed by each writer (``batches``).
    """

    def __init__(self, log: VersionLog):
        self.log = log
        self.spark = log.spark

    def exists(self) -> bool:
        return self.log.latest() is not None

    def create(self, schema: StructType) -> Version:
        """Create an empty table at version 0 if none exists, and return the latest version."""
        metadata = {
            "schema": schema.jsonValue(),
            "rows": 0,
            "since": 1,
            "written": {},
            "batches": {},
        }
        return self.log.latest() or self.log.publish(self.log.draft(), 0, metadata)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the latest."""
        version = self.log.latest() if number is None else self.log.get(number)
        if version is None:
            raise FileNotFoundError(f"there is no table at {self.log.root}")
        return version

    @property
    def schema(self) -> StructType:
        return _get_schema(self.version())

    def applied(self, batch: BatchId | None) -> Version | None:
        """Return the writer's latest version if ``batch`` is already committed, else ``None``."""
        latest = self.log.latest() if batch else None
        last_batch = latest.note["batches"].get(batch.writer) if latest else None
        if last_batch is None or last_batch["number"] < batch.number:
            return None
        return self.log.get(last_batch["version"])

    def checkpoint(self, writer: str) -> str:
        """Return the streaming checkpoint path, kept under the table root so they move together."""
        return f"{self.log.root}/checkpoints/{writer}"

    def _store(
        self,
        base: Version,
        dfs: Iterable[DataFrame],
        batch: BatchId | None,
        keep: bool,
        manifest: DataFrame | None = None,
        **metadata: Any,
    ) -> Version:
        """Commit ``dfs`` as the version after ``base``: append if ``keep``, else overwrite."""
        if committed_version := self.applied(batch):
            return committed_version
        staging_dir = self.log.draft()
        row_count = 0
        version_col = F.lit(base.number + 1)
        for df in dfs:
            versioned_df = cast_to_schema(df, _get_schema(base)).withColumn(
                VERSION_COLUMN, version_col
            )
            row_count += write_parquet(versioned_df, f"{staging_dir}/{ROW_COUNT_KEY}")[
                "rows"
            ]
        if manifest is not None:
            manifest.withColumn(VERSION_COLUMN, version_col).write.parquet(
                f"{staging_dir}/{_MANIFEST}"
            )
        if keep:
            metadata.update(rows=base.note["rows"] + row_count)
        else:
            metadata.update(rows=row_count, since=base.number + 1)
        return self._publish(
            base, staging_dir, batch, written={"insert": row_count}, **metadata
        )

    def _folders(self, subdir: str, versions: Iterable[int]) -> list[str]:
        return [f"{self.log.folder(number)}/{subdir}" for number in versions]

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*paths)
        # limit(0) marks the relation as empty so the optimizer can eliminate joins against it.
        return df if paths else df.limit(0)

    def _publish(
        self, base: Version, staging_dir: str, batch: BatchId | None, **metadata: Any
    ) -> Version:
        next_version = base.number + 1
        batches = dict(base.note["batches"])
        if batch:
            batches[batch.writer] = {"number": batch.number, "version": next_version}
        return self.log.publish(
            staging_dir, next_version, {**base.note, **metadata, "batches": batches}
        )


class Table(VersionedTable):
    """A table that supports appends and full overwrites. Created on first write."""

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later writes do not affect it."""
        snapshot = self.version(version)
        return self.appended(snapshot.note["since"] - 1, snapshot.number)

    def appended(self, after_version: int, end_version: int) -> DataFrame:
        """Read the rows written after ``after_version``, up to and including ``end_version``."""
        return self.written_by(
            self._in_force(range(after_version + 1, end_version + 1))
        )

    def written_by(self, versions: Iterable[int]) -> DataFrame:
        """Read the rows written by ``versions``, including any that were later rolled back."""
        return self._scan(self._folders(ROW_COUNT_KEY, versions), self.schema)

    def withdrawn(self) -> list[int]:
        """Return the rolled-back versions, whose rows are excluded from every snapshot."""
        return self.version().note.get("withdrawn", [])

    def read_latest(self, key: str, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but keep only the rows from the latest write of each ``key``."""
        snapshot = self.version(version)
        versions = self._in_force(range(snapshot.note["since"], snapshot.number + 1))
        paths = self._folders(ROW_COUNT_KEY, versions)
        df = self._scan(paths, _get_schema(snapshot).add(VERSION_COLUMN, "integer"))
        if len(paths) > 1:
            max_version = F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
            df = df.join(
                df.groupBy(key).agg(max_version), [key, VERSION_COLUMN], "left_semi"
            )
        return df.drop(VERSION_COLUMN)

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Read the written rows as a file stream, starting with all existing data.

        Micro-batches contain whole commits unless ``max_batch_bytes`` is set to split a backlog.
        """
        reader = self.spark.readStream.schema(
            self.schema.add(VERSION_COLUMN, "integer")
        )
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(f"{self.log.published}/*/{ROW_COUNT_KEY}")

    def append(
        self, rows: DataFrame, batch: BatchId | None = None, **metadata: Any
    ) -> Version:
        """Append ``rows`` and record ``metadata`` in the same commit."""
        return self._store(
            self.create(rows.schema), [rows], batch, keep=True, **metadata
        )

    def replace(
        self, rows: DataFrame, batch: BatchId | None = None, **metadata: Any
    ) -> Version:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._store(
            self.create(rows.schema), [rows], batch, keep=False, **metadata
        )

    def load(
        self, dfs: Iterable[DataFrame], manifest: DataFrame, name: str | None
    ) -> Version:
        """Append ``dfs`` and the ``manifest`` of their source files in a single commit."""
        base = self.version()
        load_info = {"name": name, "version": base.number + 1}
        return self._store(
            base, dfs, None, keep=True, manifest=manifest, last_load=load_info
        )

    def manifests(self, schema: str) -> DataFrame:
        """Read the manifests of all loads that have not been rolled back."""
        manifest_schema = StructType.fromDDL(schema).add(VERSION_COLUMN, "integer")
        if not self.exists() or "last_load" not in self.version().note:
            return self._scan([], manifest_schema)
        manifests_df = self._scan(
            [f"{self.log.published}/*/{_MANIFEST}"], manifest_schema
        )
        return manifests_df.filter(~F.col(VERSION_COLUMN).isin(self.withdrawn()))

    def withdraw(self, name: str) -> int:
        """Roll back all loads named ``name`` and return the number of rows removed."""
        base = self.version()
        load_versions = [
            version
            for version in map(self.log.get, self._in_force(range(1, base.number + 1)))
            if version.note.get("last_load")
            == {"name": name, "version": version.number}
        ]
        deleted_count = sum(
            version.note["written"]["insert"] for version in load_versions
        )
        if load_versions:
            staging_dir = self.log.draft()
            self.log.files.make_folder(f"{staging_dir}/{ROW_COUNT_KEY}")
            rolled_back = self.withdrawn() + [
                version.number for version in load_versions
            ]
            remaining = base.note["rows"] - deleted_count
            write_counts = {"delete": deleted_count}
            self._publish(
                base,
                staging_dir,
                None,
                rows=remaining,
                written=write_counts,
                withdrawn=rolled_back,
            )
        return deleted_count

    def _in_force(self, versions: Iterable[int]) -> list[int]:
        return sorted(set(versions) - set(self.withdrawn()))


def write_parquet(rows: DataFrame, folder: str, **metrics: str) -> dict[str, Any]:
    """Append to a staging directory, observing the row count and SQL ``metrics`` in one pass."""
    observation = Observation()
    metric_exprs = (
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {"rows": "count(*)", **metrics}.items()
    )
    rows.observe(observation, *metric_exprs).write.mode("append").parquet(
        folder, compression=_COMPRESSION
    )
    return observation.get


def _get_schema(version: Version) -> StructType:
    return StructType.fromJson(version.note["schema"]).toNullable()

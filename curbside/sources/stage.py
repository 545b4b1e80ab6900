"""Load files from a stage: a landing area that upstream systems write to."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.files import HadoopFileSystem
from curbside.operators.columns import align_to_schema
from curbside.session import cached, clone_session
from curbside.tables.table import Table

# Maximum number of file paths to collect and read at once, regardless of load size.
FILES_PER_READ = 10_000
_MANIFEST_SCHEMA = "path string, length bigint, modified timestamp"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and its read/write options."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet", {"compression": "snappy", "mergeSchema": "true"})


@dataclass(frozen=True)
class Stage:
    """A staging location and its file format."""

    location: str
    file_format: FileFormat = PARQUET

    def locate(self, spark: SparkSession, folders: Sequence[str]) -> list[str]:
        """Return the absolute paths of the ``folders`` that exist."""
        fs = HadoopFileSystem(spark, self.location)
        paths = dict.fromkeys(
            fs.absolute(f"{self.location}/{folder}") for folder in folders
        )
        return [path for path in paths if fs.exists(path)]

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the files at ``paths``, inferring their schema."""
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        return spark.read.load(
            escaped_paths, self.file_format.source, **self.file_format.options
        )

    def listing(self, spark: SparkSession, roots: Sequence[str]) -> DataFrame:
        """List the ``path``, ``length`` and ``modified`` time of files at or below ``roots``."""
        top_level_roots = [
            a for a in roots if not any(a.startswith(f"{b}/") for b in roots)
        ]
        files_df = spark.read.load(
            top_level_roots, "binaryFile", recursiveFileLookup="true"
        )
        # Only metadata is read, so the default of one task per 128 MB would be wasteful.
        listing_df = files_df.selectExpr(
            "path", "length", "modificationTime AS modified"
        )
        return listing_df.coalesce(spark.sparkContext.defaultParallelism)

    def deliveries(
        self, listing_df: DataFrame, roots: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield one DataFrame per root for each batch of files, with case-sensitive columns."""
        case_sensitive_spark = clone_session(
            listing_df.sparkSession, {"spark.sql.caseSensitive": "true"}
        )
        paths = (path for (path,) in listing_df.select("path").toLocalIterator())
        while path_batch := list(islice(paths, FILES_PER_READ)):
            paths_by_root = defaultdict(list)
            for path in path_batch:
                paths_by_root[
                    next(r for r in roots if f"{path}/".startswith(f"{r}/"))
                ].append(path)
            yield from (
                self.read(case_sensitive_spark, paths_by_root[r])
                for r in roots
                if r in paths_by_root
            )

    def put(self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
        """Append ``df`` to ``folder`` as new files."""
        writer = df.write.format(self.file_format.source).options(
            **self.file_format.options
        )
        writer.mode("append").partitionBy(*partition_by).save(
            f"{self.location}/{folder}"
        )


class StagedFileChangedError(RuntimeError):
    """Raised when a previously loaded file has changed. No rows are loaded."""


def copy_into(
    table: Table,
    stage: Stage,
    folders: Sequence[str],
    force: bool = False,
    name: str | None = None,
) -> int:
    """Load new files from ``folders`` into ``table`` and return the number of rows inserted.

    Columns are matched by case-sensitive name. Extra source columns are dropped, and missing ones
    are filled with null. If the table doesn't exist, it is created with the schema of the first
    non-empty folder. ``name`` identifies the load so it can be rolled back later.

    Each load's file manifest is committed atomically with its rows, so loading is idempotent across
    reruns and crashes. The load fails if a previously loaded file's size or modification time has
    changed: roll back the load that ingested it, or pass ``force`` to load all files regardless.
    """
    roots = stage.locate(table.spark, folders)
    if not roots:
        return 0
    loaded_files_df = table.manifests(_MANIFEST_SCHEMA).filter(F.lit(not force))
    with cached(
        _find_new_or_changed_files(stage.listing(table.spark, roots), loaded_files_df)
    ) as files_df:
        file_count, changed_path = files_df.selectExpr(
            "count(*)", "min(IF(was_loaded, path, NULL))"
        ).first()
        if changed_path:
            raise StagedFileChangedError(
                f"{changed_path} has changed since it was loaded"
            )
        if not file_count:
            return 0
        source_dfs = stage.deliveries(
            files_df.coalesce(math.ceil(file_count / FILES_PER_READ)), roots
        )
        first_df = next(source_dfs)
        table.create(first_df.schema)
        aligned_dfs = (
            align_to_schema(df, table.schema) for df in chain([first_df], source_dfs)
        )
        manifest_df = files_df.drop("was_loaded")
        return table.load(
            _union_in_batches(aligned_dfs, len(roots)), manifest_df, name
        ).note["written"]["insert"]


def _find_new_or_changed_files(
    listing_df: DataFrame, loaded_files_df: DataFrame
) -> DataFrame:
    """Return new or modified files, with ``was_loaded`` flagging previously loaded paths."""
    loaded_versions_df = loaded_files_df.groupBy("path").agg(
        F.collect_set(F.struct("length", "modified")).alias("as")
    )
    is_unchanged = F.array_contains("as", F.struct("length", "modified"))
    files_df = listing_df.join(loaded_versions_df, "path", "left").filter(
        ~is_unchanged.eqNullSafe(True)
    )
    return files_df.select(*listing_df.columns, F.isnotnull("as").alias("was_loaded"))


def _union_in_batches(dfs: Iterator[DataFrame], batch_size: int) -> Iterator[DataFrame]:
    while batch := list(islice(dfs, batch_size)):
        yield reduce(DataFrame.union, batch)

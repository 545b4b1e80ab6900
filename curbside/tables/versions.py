"""A log of numbered version directories with atomic commits.

A job writes to a staging directory and then renames it to the next version number. The rename is
the only commit point, so the file system must support atomic directory renames. Committed versions
are never modified or deleted.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from curbside.files import HadoopFileSystem

_METADATA_FILE = "note.json"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, so the job is safe to retry."""


@dataclass(frozen=True)
class Version:
    """A committed version and the JSON metadata recorded by its writer."""

    number: int
    note: dict[str, Any]


class VersionLog:
    """Reads and commits the versions stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)
        self.published = f"{self.root}/versions"

    def folder(self, number: int) -> str:
        return f"{self.published}/{number:010d}"

    def get(self, number: int) -> Version:
        return Version(
            number,
            json.loads(self.files.read_text(f"{self.folder(number)}/{_METADATA_FILE}")),
        )

    def latest(self) -> Version | None:
        dir_name = self.files.last_match(f"{self.published}/[0-9]*")
        return None if dir_name is None else self.get(int(dir_name))

    def draft(self) -> str:
        """Return a new staging path. Its underscore prefix hides it from Spark in any location."""
        return f"{self.root}/drafts/_{uuid.uuid4().hex}"

    def publish(
        self, staging_dir: str, number: int, metadata: dict[str, Any]
    ) -> Version:
        self.files.write_text(f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata))
        try:
            self.files.move(staging_dir, self.folder(number))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root} already has version {number}"
            ) from exc
        return Version(number, metadata)

"""Result reporting for incremental job runs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

# A job calls this when it has found pending changes, before it writes anything.
BeginCallback = Callable[[], None]


def unannounced() -> None:
    """No-op ``BeginCallback`` for runs that are not recorded in the task history."""


@dataclass
class JobResult:
    """Counts of changes consumed and rows written by a run. ``str()`` gives the status message."""

    table: str
    rows_in: int = 0
    rows_out: int = 0

    def add(self, rows_in: int, rows_out: int) -> None:
        self.rows_in += rows_in
        self.rows_out += rows_out

    def __str__(self) -> str:
        if not self.rows_in:
            return f"{self.table} is up to date: nothing was pending"
        return (
            f"{self.table} updated successfully: "
            f"{self.rows_in} changes consumed, {self.rows_out} rows written"
        )

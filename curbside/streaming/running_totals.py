"""Running totals that support corrections to previously processed facts.

A streaming aggregation can't retract values. To support retractions, a fact table stores each
fact's latest contribution, and its change log provides the deltas to apply to the totals.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.merge import MergeRule
from curbside.tables.keyed import AUDIT_COLUMN, KeyedTable, TableSpec
from curbside.tables.table import BatchId
from curbside.warehouse import ANALYTICS, HARMONIZED, Warehouse


@dataclass(frozen=True)
class RunningTotals:
    """Maintains the non-key columns of ``totals`` as sums over ``facts``.

    ``facts`` must contain every column of ``totals``.
    """

    facts: KeyedTable
    totals: KeyedTable

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        name: str,
        facts_spec: TableSpec,
        totals_spec: TableSpec,
    ) -> RunningTotals:
        logged_facts_spec = replace(
            facts_spec, log_previous=tuple(totals_spec.schema.names)
        )
        return cls(
            warehouse.keyed_table(HARMONIZED, f"{name}_facts", logged_facts_spec),
            warehouse.keyed_table(ANALYTICS, name, totals_spec),
        )

    def read(self) -> DataFrame:
        return self.totals.read().drop(AUDIT_COLUMN)

    def apply(self, facts_df: DataFrame, rule: MergeRule, batch_id: BatchId) -> None:
        """Merge ``facts_df`` and update the totals, deleting groups whose sums all reach zero.

        Both writes use ``batch_id``, so a retry after a failure between them only runs the second.
        """
        changes_df = self.facts.changes(
            self.facts.merge(facts_df, rule, batch_id).number
        )
        group_keys = self.totals.layout.keys
        sum_columns = [
            name for name in self.totals.layout.schema.names if name not in group_keys
        ]
        retractions_df = changes_df.selectExpr(
            *(f"previous_{name}" for name in group_keys),
            *(f"-previous_{name}" for name in sum_columns),
        )
        deltas_df = (
            changes_df.select(*group_keys, *sum_columns)
            .union(retractions_df)
            .groupBy(*group_keys)
            .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in sum_columns))
            .filter(" OR ".join(f"{name} != 0" for name in sum_columns))
        )
        update_exprs = {name: f"stored.{name} + source.{name}" for name in sum_columns}
        delete_condition = " AND ".join(f"{expr} = 0" for expr in update_exprs.values())
        self.totals.merge(
            deltas_df,
            MergeRule(update=update_exprs, delete_if=delete_condition),
            batch_id,
        )

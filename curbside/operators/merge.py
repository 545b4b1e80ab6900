"""Compute the change set of a keyed upsert with a single join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_TYPE = "change_type"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


@dataclass(frozen=True)
class MergeRule:
    """Merge clauses, as SQL expressions over ``source.<column>`` and ``stored.<column>``.

    By default, matched rows are updated with all source values and unmatched source rows are inserted.

    Attributes:
        match_if: Match condition applied in addition to key equality.
        update: Per-column expressions that override the source values for matched rows.
        update_if: Condition for updating a matched row.
        keep_if: Condition for keeping the stored values; the update is still stamped and logged.
        insert_if: Condition for inserting an unmatched source row.
        delete_if: Condition for deleting a matched row. Takes precedence over ``update_if``.
    """

    match_if: str = "true"
    update: Mapping[str, str] = field(default_factory=dict)
    update_if: str = "true"
    keep_if: str = "false"
    insert_if: str = "true"
    delete_if: str = "false"


UPSERT = MergeRule()


def build_key_match_sql(
    left_alias: str, right_alias: str, keys: Sequence[str], null_safe: bool
) -> str:
    """Build a SQL equi-join condition on ``keys`` between two table aliases."""
    operator = "<=>" if null_safe else "="
    return " AND ".join(
        f"{left_alias}.`{key}` {operator} {right_alias}.`{key}`" for key in keys
    )


def compute_merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rule: MergeRule = UPSERT,
    null_safe: bool = False,
    previous_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per insert, update or delete from merging ``source`` into ``target``.

    Each row has the new values of ``columns``, the ``change_type`` and the target's values of
    ``previous_cols`` as ``previous_<name>``. Other source columns are only used by the rule. Keys
    containing nulls never match unless ``null_safe`` is set.
    """
    join_condition = F.expr(
        f"{build_key_match_sql('source', 'stored', keys, null_safe)} AND ({rule.match_if})"
    )
    matched = "stored._found IS NOT NULL"
    # Drop unchanged rows with explode. With a filter on many columns, a downstream join would make
    # Spark's constraint propagation enumerate every combination of their aliases and hang.
    change_type = f"""explode(
        CASE WHEN NOT ({matched}) THEN IF({rule.insert_if}, array('{INSERT}'), NULL)
             WHEN {rule.delete_if} THEN array('{DELETE}')
             WHEN {rule.update_if} THEN array('{UPDATE}')
        END)"""

    def build_value_sql(name: str) -> str:
        value_sql = f"{'source' if name in source.columns else 'stored'}.`{name}`"
        if name in rule.update:
            value_sql = f"IF({matched}, {rule.update[name]}, {value_sql})"
        return (
            f"IF(_keeps, stored.`{name}`, {value_sql})"
            if name in target.columns
            else value_sql
        )

    # The join uses the left side's session. A stateful stream's session has adaptive execution off.
    return (
        target.selectExpr("*", "true AS _found")
        .alias("stored")
        .join(source.alias("source"), join_condition, "right")
        .selectExpr(
            "*",
            f"{change_type} AS _change",
            f"{matched} AND ({rule.keep_if}) AS _keeps",
        )
        .selectExpr(
            *(f"{build_value_sql(name)} AS `{name}`" for name in columns),
            f"_change AS {CHANGE_TYPE}",
            *(f"stored.`{name}` AS `previous_{name}`" for name in previous_cols),
        )
    )

"""Validate unique, not-null, accepted-value and foreign key constraints, which plain files do not enforce.

Every constraint is expressed as a maximum count per value: one for a unique key, zero for an invalid row, and
zero for a foreign key unless the parent table contains the value. Checking all constraints therefore takes one
scan per table and a single aggregation, which combines hot keys map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNLIMITED = 2**63 - 1


@dataclass(frozen=True)
class Constraint:
    """Limits each non-null result of the SQL expression `value` to `allowed` rows, unless it exists in `parent`."""

    name: str
    table: str
    value: str
    allowed: int = 0
    parent: tuple[str, str] | None = None


def unique(name: str, table: str, *columns: str) -> Constraint:
    """Require the combination of `columns` to be unique. Rows with a null in any of them are ignored."""
    return Constraint(
        name,
        table,
        " || '|' || ".join(f"string({column})" for column in columns),
        allowed=1,
    )


def not_null(name: str, table: str, column: str, *id_cols: str) -> Constraint:
    """Require the column to be non-null. Violating rows are identified by `id_cols`."""
    concat_args = ", ".join(["'|'", *(f"string({id_col})" for id_col in id_cols)])
    return Constraint(
        name, table, f"IF({column} IS NULL, concat_ws({concat_args}), NULL)"
    )


def accepted_values(
    name: str, table: str, column: str, values: Sequence[str]
) -> Constraint:
    """Require the column to be null or one of `values`."""
    return Constraint(
        name, table, f"IF({column} IN ({', '.join(map(repr, values))}), NULL, {column})"
    )


def foreign_key(
    name: str, table: str, column: str, parent_table: str, parent_column: str
) -> Constraint:
    """Require every non-null value of the column to exist in the parent column."""
    return Constraint(
        name,
        table,
        f"string({column})",
        parent=(parent_table, f"string({parent_column})"),
    )


def find_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Constraint]
) -> DataFrame:
    """Return one (rule, value, n_rows) row per violated rule and offending value. Empty if all tables are valid."""
    exprs_by_table: dict[str, list[str]] = {}
    for rule_no, rule in enumerate(rules):
        exprs_by_table.setdefault(rule.table, []).append(
            f"{rule_no}, {rule.value}, 1L, {rule.allowed}L"
        )
        if rule.parent:
            table, value = rule.parent
            exprs_by_table.setdefault(table, []).append(
                f"{rule_no}, {value}, 0L, {_UNLIMITED}L"
            )
    scans = (
        tables[table].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (rule_no, value, n_rows, allowed)"
        )
        for table, exprs in exprs_by_table.items()
    )
    return (
        reduce(DataFrame.union, scans)
        .where("value IS NOT NULL")
        .groupBy("rule_no", "value")
        .agg(F.sum("n_rows").alias("n_rows"), F.max("allowed").alias("allowed"))
        .where("n_rows > allowed")
        .select(
            F.get(F.lit([rule.name for rule in rules]), F.col("rule_no")).alias("rule"),
            "value",
            "n_rows",
        )
    )

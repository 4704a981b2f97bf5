"""Helpers for building columns. Expression arguments accept either a Column or a SQL string."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def to_aliased_columns(expressions: Mapping[str, Expression]) -> list[Column]:
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown past an expensive expression, so that downstream filters do not recompute it."""
    return F.explode_outer(F.array(value))


def first_failed_check(**checks: Expression) -> Column:
    """Return the name of the first check that evaluates to false or null, or null if all checks pass.

    Name each check after its failure reason: ``first_failed_check(undated="ts IS NOT NULL")``.
    """

    def name_if_failed(name: str, condition: Expression) -> Column:
        if isinstance(condition, str):
            return F.expr(f"if({condition}, NULL, '{name}')")
        return F.when(condition, None).otherwise(name)

    return F.coalesce(*(name_if_failed(*check) for check in checks.items()))

"""Composable Spark SQL expression strings shared by the operators.

A SQL string reaches the JVM in one Py4J call, whereas `Column` arithmetic takes several calls per operator.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, using each keyword as the alias."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names as SQL identifiers. Used for caller-supplied passthrough columns."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def inline_rows(*rows: dict[str, str]) -> str:
    """Build an `inline` generator that emits one row per mapping of column names to expressions."""
    structs = [
        ", ".join(f"'{name}', {value}" for name, value in row.items()) for row in rows
    ]
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )


def pushdown_barrier(**expressions: str) -> str:
    """Wrap expressions in a single-row generator so predicate pushdown cannot inline them into later filters.

    Inlining a long expression recomputes it and can make the generated method too large for the JIT compiler.
    """
    return inline_rows(expressions)

"""Literals, identifiers and other helpers for building SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for DataFrame methods that do not accept SQL strings, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]


def listed(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def identifier(name: str) -> str:
    """Quote a column or field name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote ``text`` as a string literal. Dollar signs are escaped too, or Spark would substitute ``${name}``."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\044") + "'"
    )


def string_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return listed(map(string_literal, values))


def double_literal(number: float | None) -> str:
    """Return ``number`` as a DOUBLE literal; Spark would parse a bare ``0.9`` as DECIMAL."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def eval_once(expression: str) -> str:
    """Wrap an expensive select expression so that it is evaluated exactly once per row.

    Predicate pushdown inlines a plain projection into every downstream filter that references it, which
    would parse the same input several times. A generator acts as an optimization barrier.
    """
    return f"explode(array({expression}))"

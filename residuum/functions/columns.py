"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def has_number(name: str) -> Column:
    """Check that a column is neither null nor NaN, in a form that allows predicate pushdown."""
    return column(name).isNotNull() & ~F.isnan(column(name))


def double(value: float | None) -> Column:
    """Return a double literal, or a typed null for ``None``."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def sql_double(value: float | None) -> str:
    """Format a finite double as a full-precision SQL literal.

    Expressions with hundreds of literals are built as SQL strings, because building them from
    ``Column`` objects costs one JVM call per operator.
    """
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def count_non_null(names: Iterable[str]) -> Column:
    """Count the non-null values across the named columns in each row."""
    return F.expr(
        " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in names) or "0"
    )


def map_codes(
    code: Column, labels: Mapping[object, str], default: str | None = None
) -> Column:
    """Map codes to labels. Unknown and null codes map to ``default``."""
    cases = [F.when(code == value, label) for value, label in labels.items()]
    return F.coalesce(*cases, F.lit(default).cast("string"))


def prefix_label(prefix: str, value: Column) -> Column:
    """Cast ``value`` to a string and prepend ``prefix``, e.g. ``cluster_3``."""
    return F.concat(F.lit(prefix), value.cast("string"))


def unit_hash(key: Column, seed: int) -> Column:
    """Hash each key to a deterministic pseudo-random number in [0, 1).

    Uses the first 32 bits of the MD5 digest of ``<seed>:<key>``, so the result can be reproduced
    in any database or language.
    """
    digest = F.md5(prefix_label(f"{seed}:", key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)

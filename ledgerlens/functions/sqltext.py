"""Spark SQL expression text for operations over many columns at once.

Building hundreds of Column objects one by one costs a driver round trip each;
one SQL expression string per output column (or one for a whole array) is
parsed once on the JVM side and gives the same plan.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def finite(expr: str) -> str:
    """The value as a double if finite, else NULL."""
    x = f"CAST({expr} AS DOUBLE)"
    return f"(CASE WHEN isnan({x}) OR abs({x}) = double('Infinity') THEN NULL ELSE {x} END)"


def nan_to_null(expr: str) -> str:
    x = f"CAST({expr} AS DOUBLE)"
    return f"nanvl({x}, CAST(NULL AS DOUBLE))"


def array_of(exprs: list[str]) -> str:
    return "array(" + ", ".join(exprs) + ")"


def double(x: float) -> str:
    return f"double('{x!r}')" if x != x or x in (float("inf"), float("-inf")) else f"CAST({x!r} AS DOUBLE)"


def ieee_div(a: str, b: str) -> str:
    """a / b as SQL text: x/0 is ±inf by the sign of x; 0/0, NULL and NaN give NULL."""
    a, b = nan_to_null(a), nan_to_null(b)
    q = (f"CASE WHEN {b} = 0 THEN (CASE WHEN {a} > 0 THEN double('Infinity') "
         f"WHEN {a} < 0 THEN double('-Infinity') END) ELSE {a} / {b} END")
    return nan_to_null(q)


def eps_div(a: str, b: str, eps: float = 1e-10) -> str:
    """a / (b + eps), the guarded ratio of the statement formulas."""
    return ieee_div(a, f"({b}) + {double(eps)}")

"""Column expressions for IEEE-style arithmetic on dirty doubles.

Spark runs in ANSI mode, where dividing by zero raises and NaN sorts above every
number. Financial feeds carry zero denominators, NaN and infinities, so every
ratio in the package goes through these helpers: NaN becomes NULL, x/0 is ±inf
by the sign of x, and 0/0 is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def null_double() -> Column:
    return F.lit(None).cast("double")


def pos_inf() -> Column:
    return F.lit(float("inf"))


def neg_inf() -> Column:
    return F.lit(float("-inf"))


# Added to a denominator by the statement ratios so that a zero total gives a
# huge finite value instead of an error; the fraud rules depend on that blow-up.
EPS = 1e-10


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; everything else, infinities included, is kept."""
    c = col_(c)
    return F.nanvl(c, null_double())


def finite(c: str | Column) -> Column:
    """The value if it is a finite double, else NULL (NaN and ±inf removed)."""
    c = col_(c).cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == pos_inf()), null_double()).otherwise(c)


def ieee_div(a: str | Column, b: str | Column) -> Column:
    """a / b without errors: x/0 is +inf or -inf by the sign of x, 0/0 is NULL.

    NULL or NaN inputs give NULL, and so does inf/inf.
    """
    a = nan_to_null(a)
    b = nan_to_null(b)
    signed_inf = F.when(a > 0, pos_inf()).when(a < 0, neg_inf()).otherwise(null_double())
    quotient = F.when(b == 0, signed_inf).otherwise(a / b)
    return nan_to_null(quotient)


def eps_div(a: str | Column, b: str | Column) -> Column:
    """a / (b + EPS), the guarded ratio of the statement formulas."""
    return ieee_div(a, col_(b) + F.lit(EPS))


def clip01(c: str | Column) -> Column:
    """min(max(c, 0), 1); NULL stays NULL (least/greatest alone would skip it)."""
    c = col_(c)
    return F.when(c.isNull(), null_double()).otherwise(F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a metric: 0 when the denominator is 0 (a zero count)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def seeded_unit(seed: int, *parts: str | Column) -> Column:
    """A reproducible value in [0, 1] from MD5 of 'seed|part1|part2...'.

    The first 8 hex digits of the digest, read as an unsigned 32-bit integer,
    divided by 2**32 - 1. Depends only on the key, never on partitioning.
    """
    h = seeded_hash32(seed, *parts)
    return h.cast("double") / F.lit(4294967295.0)


def seeded_hash32(seed: int, *parts: str | Column) -> Column:
    text = F.concat(F.lit(f"{seed}|"), *_join_with_bar(parts))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_hash60(seed: int, *parts: str | Column) -> Column:
    """A 60-bit non-negative integer from the first 15 hex digits of the MD5."""
    text = F.concat(F.lit(f"{seed}|"), *_join_with_bar(parts))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def _join_with_bar(parts):
    out = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit("|"))
        out.append(col_(p).cast("string"))
    return out

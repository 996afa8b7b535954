"""Factor-vector expressions.

A predicted score is the dot product of a user and an item vector. It is computed with
higher-order array functions so it stays on the JVM: every element is widened to double
and the products are added in index order, which makes the result reproducible bit for
bit (and equal to the same sum done in NumPy in the blocked top-k).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(u: Column, v: Column) -> Column:
    """Dot product in index order; null when lengths differ or an element is null."""
    prods = F.zip_with(u, v, lambda a, b: a.cast("double") * b.cast("double"))
    summed = F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(F.size(u) == F.size(v), summed)


def is_well_formed(v: Column, rank: int | Column | None = None) -> Column:
    """Not null, no null/NaN/infinite element and, if given, exactly ``rank`` long."""
    ok = v.isNotNull() & ~F.exists(
        v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    if rank is not None:
        ok = ok & (F.size(v) == (rank if isinstance(rank, Column) else F.lit(rank)))
    return ok


def prefix(v: Column, n: int) -> Column:
    """The first ``n`` elements (all of them when the vector is shorter)."""
    return F.slice(v, 1, n)

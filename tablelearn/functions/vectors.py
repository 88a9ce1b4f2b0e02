"""Array-of-double expressions used by the clustering fits (JVM-side, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


def outer(v: Column) -> Column:
    """All products of two entries of `v`, as one flat array in row order."""
    return F.flatten(F.transform(v, lambda a: F.transform(v, lambda b: a * b)))


def nearest(point: Column, centers: Column) -> Column:
    """struct(d, cluster) of the nearest centre; `centers` is array<struct<cluster, center>>.

    Ties go to the smaller cluster number, since structs compare field by field.
    """
    return F.array_min(
        F.transform(
            centers,
            lambda c: F.struct(sq_dist(point, c["center"]).alias("d"), c["cluster"].alias("cluster")),
        )
    )


def unit_random(*cols: Column, seed: int) -> Column:
    """A reproducible number in (0, 1) from a hash of `cols` and `seed`.

    It depends only on the values, so a fit gives the same start however the data is
    partitioned and whichever task recomputes it.
    """
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))

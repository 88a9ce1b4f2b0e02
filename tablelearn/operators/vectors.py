"""Building feature vectors from table columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def points_from_columns(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    """Add `out` = [c1, c2, ...] as doubles, the point layout every clustering fit reads.

    Rows with a null coordinate keep a null inside the array; filter them first where a fit
    needs complete points.
    """
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in columns]))

"""Drawing-canvas inputs: clicked points and clustering requests.

Clicks are pixel coordinates; each click is its own point (a double click counts twice). A
request names a session, an algorithm and a cluster count typed as text; its points are the
session's clicks at or before the request time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.numbers import parse_int32_any_script
from tablelearn.operators.vectors import points_from_columns

ALGORITHMS = ("kmeans", "gmm")

NULL_COORDINATE = "null coordinate"
UNREADABLE_K = "cluster count does not read as an integer"
K_BELOW_ONE = "cluster count below 1"
UNKNOWN_ALGORITHM = "unknown algorithm"


@dataclass
class Split:
    """Kept rows and quarantined rows (with a `reason` column)."""

    kept: DataFrame
    rejected: DataFrame


def click_points(clicks: DataFrame) -> Split:
    """Clicks with both coordinates as (click_id, session_id, clicked_at, x, y); clicks with a
    null coordinate are quarantined. Off-canvas and repeated pixels are kept."""
    ok = F.col("x").isNotNull() & F.col("y").isNotNull()
    cols = ["click_id", "session_id", "clicked_at", F.col("x").cast("double"), F.col("y").cast("double")]
    kept = clicks.where(ok).select(*cols)
    rejected = clicks.where(~ok).select(*cols, F.lit(NULL_COORDINATE).alias("reason"))
    return Split(kept, rejected)


def point_vectors(points: DataFrame) -> DataFrame:
    """(click_id, session_id, features = [x, y])."""
    return points_from_columns(points, ["x", "y"]).select("click_id", "session_id", "features")


def parse_requests(requests: DataFrame) -> DataFrame:
    """(request_id, session_id, algorithm, k, valid, reason, requested_at).

    k reads the typed text as the canvas did: an optional single sign and decimal digits of any
    script, no white space, within the 32-bit range. Valid requests have k >= 1 and a known
    algorithm; `reason` says why a request is invalid.
    """
    k = parse_int32_any_script(F.col("k_text"))
    reason = (
        F.when(~F.col("algorithm").isin(*ALGORITHMS) | F.col("algorithm").isNull(), F.lit(UNKNOWN_ALGORITHM))
        .when(k.isNull(), F.lit(UNREADABLE_K))
        .when(k < 1, F.lit(K_BELOW_ONE))
    )
    return requests.select(
        "request_id",
        "session_id",
        "algorithm",
        k.alias("k"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        "requested_at",
    )

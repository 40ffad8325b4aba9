"""Joins against small per-group tables, broadcast only after their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.session import shared_root

# Per-group side tables (one row per dataset) are broadcast up to this many rows.
BROADCAST_MAX_ROWS = 100_000


def materialize_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute ``df`` once into the shared checkpoint folder and count its rows."""
    shared_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return stored, stored.count()


def join_per_group(big: DataFrame, per_group: DataFrame, on: str | list[str], how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Join rows to a per-group table: broadcast when its counted size is at most ``max_rows``.

    Broadcasting leaves the big side where it is, so a group holding a large
    share of the rows costs nothing extra; beyond the limit Spark's shuffle
    join (with adaptive skew splitting) takes over. Pass ``rows`` when
    ``per_group`` is already materialised and counted.
    """
    small, n = (per_group, rows) if rows is not None else materialize_small(per_group)
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)

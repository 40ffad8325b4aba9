"""Keep one current row per key, later deliveries replacing earlier ones.

The newest row wins by (landed_at, source_file, Y); on a full tie the row
already in the table stays, so merging the same input again changes nothing.
Picking the maximum is associative, so merging deliveries one at a time or all
at once gives the same table. The choice is a grouped ``max`` of a struct, which
Spark combines map-side: a key with very many rows costs one partial row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ("landed_at", "source_file", "Y")


def latest_per_key(rows: DataFrame, key: str = "Person_ID", order: tuple[str, ...] = ORDER) -> DataFrame:
    """One row per key: the greatest by ``order`` (then by ``_existing``, if present)."""
    rest = [c for c in rows.columns if c not in (key, *order)]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = rows.groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)])


def merge_latest(existing: DataFrame | None, incoming: DataFrame, key: str = "Person_ID") -> DataFrame:
    """Merge ``incoming`` into ``existing`` (same columns), keeping the latest row per key."""
    cols = incoming.columns
    inc = incoming.withColumn("_existing", F.lit(0))
    if existing is None:
        both = inc
    else:
        both = existing.select(*cols).withColumn("_existing", F.lit(1)).unionByName(inc)
    order = (*ORDER, "_existing")
    return latest_per_key(both, key, order).select(*cols)

"""Versions of a row over time, and the version that was valid at a given moment.

All steps group or sort by key only after equal landing times (and equal requests) of
a key were combined on the map side. A key therefore brings at most one row per
landing time and one per requested moment to its task, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(rows: DataFrame, key: str, time: str, order: list[str]) -> DataFrame:
    """One row per version: key, valid_from, valid_to and the ``order`` columns.

    Of rows with the same key and time, the greatest by ``order`` counts. A version
    ends when the next one begins; the last one has no end.
    """
    versions = rows.groupBy(key, F.col(time).alias("valid_from")).agg(F.max(F.struct(*order)).alias("version"))
    by_time = Window.partitionBy(key).orderBy("valid_from")
    return versions.select(key, "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "version.*")


def valid_at(requests: DataFrame, history: DataFrame, key: str, moment: str) -> DataFrame:
    """Each distinct request (key, moment) with the version valid then: begun by the moment, not ended.

    Requests are sorted among the versions and take the last one before them, so no
    request is compared with more than one version. All version columns are NULL
    when there was none yet.
    """
    columns = [c for c in history.columns if c != key]
    events = history.select(key, F.col("valid_from").alias(moment), F.lit(0).alias("_asks"), F.struct(*columns).alias("_version"))
    asked = requests.select(key, moment).distinct().withColumn("_asks", F.lit(1))
    so_far = Window.partitionBy(key).orderBy(moment, "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.unionByName(asked, allowMissingColumns=True).withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
    return found.where("_asks = 1").select(key, moment, *[F.col(f"_version.{c}").alias(c) for c in columns])

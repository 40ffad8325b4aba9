"""Telling document rows apart, carrying decisions back to them, and numbering rows inside large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators.joins import join_per_group
from refinery.session import shared_root

# Two independent 64-bit hashes of (doc_id, text): doc_id alone may be null or repeated.
ROW_KEYS = ("row_key_a", "row_key_b")
ROWS_PER_BUCKET = 10_000


def row_keys(doc_id: str = "doc_id", text: str = "text") -> list:
    """Columns identifying a row by its id and text; only rows equal in both share them."""
    return [
        F.xxhash64(F.lit(1), doc_id, F.col(text).isNull(), text).alias(ROW_KEYS[0]),
        F.xxhash64(F.lit(2), text, doc_id, F.col(doc_id).isNull()).alias(ROW_KEYS[1]),
    ]


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, with underscores added until none is a column of ``df``."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row keys are in ``chosen``, with all their columns.

    Rows repeated with the same doc_id and text are returned once. The text is
    shuffled once, by the row keys.
    """
    a, b = free_names(docs, *ROW_KEYS)
    keyed = docs.select("*", *[k.alias(n) for k, n in zip(row_keys(), (a, b))])
    keys = chosen.select(F.col(ROW_KEYS[0]).alias(a), F.col(ROW_KEYS[1]).alias(b))
    return keyed.join(keys, [a, b], "left_semi").dropDuplicates([a, b]).select(*[F.col(f"`{c}`") for c in docs.columns])


def running_totals(rows: DataFrame, group: str, amount: str, order: list[str],
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the earlier rows of the same group.

    A group is dealt into buckets of about ``rows_per_bucket`` rows by a hash of
    the ``order`` columns; buckets are totalled first, so that a group holding a
    large share of all rows is numbered by many tasks. The order is by bucket,
    then by ``order``. ``rows`` is read three times and should be stored;
    ``group`` must not be null.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / rows_per_bucket).alias("_buckets"))
    dealt = join_per_group(rows, sizes, group).withColumn("_bucket", F.pmod(F.xxhash64(*order), F.col("_buckets"))).drop("_buckets")
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_bucket").agg(F.sum(amount).alias("_sum"))
        .select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.join(starts, [group, "_bucket"])
        .withColumn("before", F.col("_start") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("_bucket", "_start")
    )

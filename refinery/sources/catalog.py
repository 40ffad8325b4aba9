"""Table writes: replace a table's data and schema, with a comment and a quality tag.

Every write goes to a folder of its own under the table's location, and the table
is pointed at it once the write has succeeded. A failed write therefore leaves
the old table as it was, and running readers keep their files. Folders of earlier
versions are never deleted here; remove them when no reader needs them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from refinery.session import table_location

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, name: str) -> None:
    database, _, _ = name.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def write_table(
    df: DataFrame,
    name: str,
    *,
    comment: str | None = None,
    quality: str | None = None,
    partition_by: tuple[str, ...] | list[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Replace table ``name`` (data and schema) with ``df`` and return the stored table."""
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    spark = df.sparkSession
    ensure_database(spark, name)
    version = uuid.uuid4().hex
    if partition_by:
        # Files by partition value, with large partitions split, instead of one file per task and value.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).option("path", f"{table_location(spark, name)}/{version}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    staged = f"{name}_{version}"
    writer.saveAsTable(staged)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {name}")
    props = {}
    if comment is not None:
        props["comment"] = comment
    if quality is not None:
        props["quality"] = quality
    if props:
        listed = ", ".join(f"{_quote(k)}={_quote(v)}" for k, v in props.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({listed})")
    return spark.table(name)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def union_tagged(frames: dict[int, DataFrame], key: str = "t") -> DataFrame:
    """Tag each table with its number in ``key`` and union them by column name.

    Duplicated rows stay; tables whose columns differ raise.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    if not frames:
        raise ValueError("no tables to union")
    tagged = [df.withColumn(key, F.lit(int(n))) for n, df in sorted(frames.items())]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def preview(df: DataFrame, cols: list[str], n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``cols``; ordered first when the sample must be repeatable."""
    picked = df.select(*cols)
    if order_by:
        picked = picked.orderBy(*order_by)
    return picked.limit(n)


def tables_with_prefix(spark: SparkSession, database: str, prefix: str = "gold_") -> dict[int, DataFrame]:
    """All tables of ``database`` named ``<prefix><digits>``, keyed by that number in order.

    Raises when there is none, so a statistics job never runs on missing layers.
    """
    pattern = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    found = {}
    for table in spark.catalog.listTables(database):
        match = pattern.match(table.name)
        if match:
            found[int(match.group(1))] = spark.table(f"{database}.{table.name}")
    if not found:
        raise RuntimeError(f"no {prefix}<n> tables in database {database}")
    return dict(sorted(found.items()))

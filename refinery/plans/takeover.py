"""Taking over a workspace that keeps separate layer tables per dataset."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.layers import GOLD_COLUMNS, SILVER_COLUMNS
from refinery.sources import catalog
from refinery.sources.landing import DATA_COLUMNS

LAYER_COLUMNS = {
    "bronze": (*DATA_COLUMNS, "_ingestion_ts"),
    "silver": tuple(c for c in SILVER_COLUMNS if c != "_t"),
    "gold": GOLD_COLUMNS,
}
_TABLE = re.compile(r"(bronze|silver|gold)_([0-9]+)")


def dataset_tables(spark: SparkSession, database: str) -> dict[str, dict[int, str]]:
    """Per layer, the tables named ``<layer>_<digits>`` by their number; other tables are ignored.

    Fails when there is no gold table, when two names mean the same number, and
    when a table lacks a column of its layer.
    """
    found: dict[str, dict[int, str]] = {layer: {} for layer in LAYER_COLUMNS}
    for name in sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary):
        match = _TABLE.fullmatch(name)
        if not match:
            continue
        layer, t = match[1], int(match[2])
        if t in found[layer]:
            raise ValueError(f"{found[layer][t]} and {name} are both {layer} tables of dataset {t}")
        missing = set(LAYER_COLUMNS[layer]) - set(spark.table(f"{database}.{name}").columns)
        if missing:
            raise ValueError(f"{database}.{name} lacks the columns {', '.join(sorted(missing))}")
        found[layer][t] = name
    if not found["gold"]:
        raise RuntimeError(f"no gold_<number> table in database {database}")
    return found


def merge_dataset_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Unite the per-dataset tables of database ``source`` into one table per layer in ``target``.

    All tables are checked before the first is written, and an earlier united
    table is only replaced once its successor is complete. Returns one row per
    table found, with its rows and the united table's rows of that dataset.
    """
    found = dataset_tables(spark, source)
    counts = []
    for layer, tables in found.items():
        if not tables:
            continue
        tagged = [
            spark.table(f"{source}.{name}").select(*LAYER_COLUMNS[layer], F.lit(t).alias("t")) for t, name in tables.items()
        ]
        united = reduce(DataFrame.unionByName, tagged)
        stored = catalog.write_table(
            united, f"{target}.{layer}", comment=f"All {layer} rows of all datasets", quality=layer, partition_by=("t",)
        )
        for rows, column in ((united, "rows"), (stored, "merged_rows")):
            counts.append(rows.groupBy("t").agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(layer).alias("layer"), "t", F.lit(column).alias("column"), "n"))
    names = [(layer, t, name) for layer, tables in found.items() for t, name in tables.items()]
    listed = spark.createDataFrame(names, "layer string, t int, table_name string")
    counted = reduce(DataFrame.unionByName, counts).groupBy("layer", "t").agg(
        *[F.sum(F.when(F.col("column") == c, F.col("n"))).alias(c) for c in ("rows", "merged_rows")]
    )
    return listed.join(counted, ["layer", "t"], "left").select(
        "layer", "t", "table_name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rows", "merged_rows")]
    )

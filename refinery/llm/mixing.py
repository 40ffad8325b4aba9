"""Interleaving the documents of several sources so that every stretch of the mix has the target weights.

Each source is cut into blocks of equal text volume. The mix is a line of slots,
one block each. Block k of a source with weight w may not come before slot
floor(k / w) and is due by slot ceil((k + 1) / w); giving each slot to the
released block with the earliest deadline meets every deadline, so after any
number t of slots a source has had more than w*t - 1 and less than w*t + 1
blocks. Weights are whole shares of a period, so the schedule repeats: one
period is worked out, and every block finds its slot from it directly.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.rows import ROW_KEYS, free_names, row_keys, running_totals, stored
from refinery.operators.joins import join_per_group

BLOCK_BYTES = 1 << 16
PERIOD = 1000
TEMPERATURE = 0.5


def _source_key(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def tempered_weights(volumes: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """Weights (source_key, weight) that raise each source's volume to ``temperature``: small sources gain."""
    return volumes.select("source_key", F.pow(F.col("bytes") + 1, F.lit(temperature)).alias("weight"))


def _earliest_deadlines(quotas: Column) -> Column:
    """Slots of one period in order, each the index of the source it goes to.

    ``quotas`` holds each source's number of slots; their sum is the period.
    """
    period = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)

    def choose(state: Column, slot: Column) -> Column:
        offers = F.transform(quotas, lambda q, i: F.struct(
            F.ceil((F.get(state["done"], i) + 1) * state["period"] / q).alias("deadline"),
            i.alias("source"),
            F.floor(F.get(state["done"], i) * state["period"] / q).alias("release"),
        ))
        next_one = F.array_min(F.filter(offers, lambda o: (o["release"] <= slot)))["source"]
        return F.element_at(F.transform(F.array(next_one), lambda chosen: F.struct(
            F.transform(state["done"], lambda d, i: d + F.when(i == chosen, 1).otherwise(0)).alias("done"),
            F.array_append(state["slots"], chosen).alias("slots"),
            state["period"].alias("period"),
        )), 1)

    start = F.struct(
        F.transform(quotas, lambda q: F.lit(0).cast("long")).alias("done"),
        F.array().cast("array<int>").alias("slots"), period.alias("period"),
    )
    return F.aggregate(F.sequence(F.lit(0).cast("long"), period - 1), start, choose)["slots"]


def schedule(weights: DataFrame, period: int = PERIOD) -> DataFrame:
    """Per source: its share of the period, the period's length, and its slots in one period.

    Weights are rounded to whole slots, at least one per source. Of all lengths from
    half of ``period`` to ``period``, the one where rounding changes the weights least
    is taken, so thirds, for example, stay exact however long the mix is.
    """
    whole = weights.agg(F.array_sort(F.collect_list(F.struct("source_key", "weight"))).alias("s"), F.sum("weight").alias("total"))
    shares = whole.select("s", F.transform("s", lambda x: x["weight"] / F.col("total")).alias("shares"))

    def rounding(length: Column) -> Column:
        return F.array_max(F.transform("shares", lambda w: F.abs(F.greatest(F.lit(1.0), F.round(w * length)) / length - w)))

    best = F.array_min(F.transform(F.sequence(F.lit(period), F.lit((period + 1) // 2)), lambda length: F.struct(
        F.round(rounding(length), 12).alias("off"), (-length).alias("length"))))
    quotas = shares.withColumn("length", -best["length"]).select("s", F.transform("shares", lambda w: F.greatest(
        F.lit(1).cast("long"), F.round(w * F.col("length")).cast("long"))).alias("quotas"))
    slots = quotas.where(F.size("s") > 0).select("s", "quotas", _earliest_deadlines(F.col("quotas")).alias("slots"))
    return slots.select("slots", F.posexplode("s").alias("i", "x"), F.get("quotas", F.col("i")).alias("quota")).select(
        "x.source_key", "quota", F.size("slots").cast("long").alias("period"),
        F.filter(F.transform("slots", lambda s, at: F.when(s == F.col("i"), at)), lambda at: at.isNotNull()).alias("starts"),
    )


def mix(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with its place in the mix: order by slot, then by ``before``.

    ``weights`` has the columns ``source`` and ``weight``; a source missing there
    gets the smallest share. Without it, weights follow :func:`tempered_weights`.
    No document is dropped or repeated: once a source has run out, the others
    go on in their proportions. A document longer than a block takes up the
    following blocks of its source as well.

    Documents with a null source form a source of their own; null and empty
    texts take no room. An empty table gives an empty result, and other columns
    of ``docs`` are ignored.

    Columns: doc_id, source, block, release, deadline, slot, before (the
    source's bytes ahead of the document) and the row keys.
    """
    rows = stored(docs.select(
        "doc_id", F.col(source).alias("source"), _source_key(source).alias("source_key"), *row_keys(),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
    ))
    volumes = rows.groupBy("source_key").agg(F.sum("bytes").alias("bytes"))
    if weights is None:
        shares = tempered_weights(volumes)
    else:
        given = weights.select(_source_key(weights.columns[0]).alias("source_key"), F.col(weights.columns[1]).cast("double").alias("weight"))
        shares = volumes.join(given, "source_key", "left").select("source_key", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    placed = running_totals(rows, "source_key", "bytes", ["doc_id", *ROW_KEYS])
    block, quota, period = F.floor(F.col("before") / block_bytes), F.col("quota"), F.col("period")
    return join_per_group(placed, schedule(shares), "source_key").withColumn("block", block).select(
        "doc_id", "source", "block",
        F.floor(F.col("block") * period / quota).alias("release"),
        F.ceil((F.col("block") + 1) * period / quota).alias("deadline"),
        (F.floor(F.col("block") / quota) * period + F.get("starts", (F.col("block") % quota).cast("int"))).alias("slot"),
        "before", *ROW_KEYS,
    )


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None, source: str = "source") -> DataFrame:
    """All rows of ``docs`` sorted by their place in the mix, so that files written from it follow the mix."""
    a, b, slot, before = free_names(docs, *ROW_KEYS, "_slot", "_before")
    places = mix(docs, weights, source).groupBy(*ROW_KEYS).agg(F.min(F.struct("slot", "before")).alias("p"))
    places = places.select(F.col(ROW_KEYS[0]).alias(a), F.col(ROW_KEYS[1]).alias(b), F.col("p.slot").alias(slot), F.col("p.before").alias(before))
    keyed = docs.select("*", *[k.alias(n) for k, n in zip(row_keys(), (a, b))])
    return (
        keyed.join(places, [a, b]).repartitionByRange(slot, before).sortWithinPartitions(slot, before)
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )

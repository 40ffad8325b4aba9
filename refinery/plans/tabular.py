"""Jobs of the tabular flow: layers, statistics and data-quality reports.

Each job reads the landing rows under ``root`` (``measurements.parquet``), keeps
the rows of dataset files, and works on all datasets at once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.landing import dataset_number
from refinery.functions.text import is_blank
from refinery.operators import faults, joins, layers, merge, regression
from refinery.session import path_exists, shared_root, table_location, table_of_input
from refinery.sources import catalog
from refinery.sources.landing import (
    DATA_COLUMNS,
    read_dataset_csv,
    read_landing_csv,
    read_landing_table,
    write_dataset_csv,
)

log = logging.getLogger(__name__)

DATABASE = "tabular"
ORIGIN_EPOCH_SECONDS = 1672531200  # 2023-01-01 00:00:00 UTC, first day of dataset 1
SPAN_DAYS = 30
# Coefficients the generated data follow; the target is 10 + X·β + noise of variance t.
TRUE_COEFFICIENTS = {
    "intercept": 10.0,
    "Age": 0.15,
    "Height": -0.30,
    "Weight": 0.20,
    "TotalMoney": 0.0005,
    "Avgbpm": -0.10,
    "Edu_MSc": 2.8,
    "Edu_Ba": 1.5,
    "Edu_PhD": 0.0,
    "Sex_M": 3.0,
}
HEIGHT_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def landing(spark: SparkSession, root: str, with_row_key: bool = False) -> DataFrame:
    """Landing rows under ``root``: the stored ``measurements`` table, or else the delivered CSV files.

    Without a stored table, ``root`` is taken as the landing folder and every
    ``<root>/<delivery folder>/dataset*.csv`` is read with its header. Row keys
    (for seeded fault injection) need the stored table, where rows have positions.
    """
    table = f"{root}/measurements.parquet"
    if path_exists(spark, table):
        return read_landing_table(spark, table, with_row_key=with_row_key)
    if with_row_key:
        raise ValueError(f"row keys need a stored landing table: {table}")
    return read_landing_csv(spark, f"{root.rstrip('/')}/*")


def _accepted(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return layers.accepted_rows(landing(spark, root), keep)


def _gold(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return layers.gold_from_accepted(_accepted(spark, root, keep), keep)


# ── layers ──────────────────────────────────────────────────────────────────


def bronze_records(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Write the bronze table: every dataset-file row unchanged, with _t and the ingest time."""
    bronze = layers.bronze_records(landing(spark, root))
    return catalog.write_table(
        bronze,
        f"{database}.bronze",
        comment="Raw rows of every dataset<t>.csv delivery, tagged with _t and ingest time",
        quality="bronze",
        partition_by=("_t",),
    ).select(*DATA_COLUMNS, "_ingestion_ts", "_t")


def silver_records(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Write the silver table: complete rows with 10 <= Height <= 90, encoded."""
    silver = layers.silver_records(layers.bronze_records(landing(spark, root)))
    return catalog.write_table(
        silver,
        f"{database}.silver",
        comment="Cleaned and encoded rows: no missing values, plausible heights",
        quality="silver",
        partition_by=("_t",),
    ).select(*layers.SILVER_COLUMNS)


def gold_features(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Write the gold table: the nine features and Y as doubles, with t."""
    gold = layers.gold_features(layers.silver_records(layers.bronze_records(landing(spark, root))))
    return catalog.write_table(
        gold,
        f"{database}.gold",
        comment="Regression-ready rows: nine numeric features and target Y",
        quality="gold",
        partition_by=("t",),
    ).select(*layers.GOLD_COLUMNS, "t")


def tabular_layers(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Refresh bronze, then silver from stored bronze, then gold from stored silver; return gold."""
    bronze = bronze_records(spark, root, database)
    silver = catalog.write_table(
        layers.silver_records(bronze),
        f"{database}.silver",
        comment="Cleaned and encoded rows: no missing values, plausible heights",
        quality="silver",
        partition_by=("_t",),
    )
    gold = catalog.write_table(
        layers.gold_features(silver),
        f"{database}.gold",
        comment="Regression-ready rows: nine numeric features and target Y",
        quality="gold",
        partition_by=("t",),
    )
    return gold.select(*layers.GOLD_COLUMNS, "t")


def silver_rejects(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Write the quarantine beside silver: dropped bronze rows with the first rule they fail."""
    rejects = layers.silver_rejects(layers.bronze_records(landing(spark, root)))
    return catalog.write_table(
        rejects,
        f"{database}.silver_rejects",
        comment="Bronze rows that silver cleaning drops, with the first failed rule",
        quality="quarantine",
        partition_by=("_t",),
    ).select(*DATA_COLUMNS, "_t", "reason")


# ── statistics ──────────────────────────────────────────────────────────────


def _stats_from_fits(fits: DataFrame) -> DataFrame:
    """Summary rows from one row per t with n_bronze, n_silver, n_gold and the unrounded mse."""
    mse = F.when(F.col("n_gold") > 0, F.bround(F.col("mse"), 4))
    return fits.select(
        F.col("t").cast("int").alias("t"),
        F.col("n_bronze").cast("long").alias("n_bronze"),
        F.col("n_silver").cast("long").alias("n_silver"),
        F.col("n_gold").cast("long").alias("n_gold"),
        F.bround(F.try_divide(100.0 * F.col("n_silver"), F.col("n_bronze")), 2).alias("pct_silver"),
        mse.alias("mse"),
        regression.residual_variance(mse, F.col("n_gold")).alias("var_estimate"),
        F.col("t").cast("double").alias("true_variance"),
    )


def stats_moments(accepted: DataFrame) -> DataFrame:
    """Per dataset and pair of gold columns, in one aggregation: counts, means and covariance.

    Rows that silver drops carry NULLs, so they count in ``rows`` (bronze) but
    not in ``n`` (gold).
    """
    keep = layers.silver_condition()
    gold_cols = [*layers.FEATURES, layers.TARGET]
    encoded = {
        "Edu_MSc": (F.col("Edu") == "MSc").cast("double"),
        "Edu_Ba": (F.col("Edu") == "Ba").cast("double"),
        "Edu_PhD": (F.col("Edu") == "PhD").cast("double"),
        "Sex_M": (F.col("Sex") == "M").cast("double"),
    }
    masked = accepted.select("t", *[F.when(keep, encoded.get(c, F.col(c))).alias(c) for c in gold_cols])
    return regression.pair_moments(masked, "t", gold_cols)


def stats_from_moments(pairs: DataFrame) -> DataFrame:
    """Summary rows from per-dataset pair moments (see :func:`stats_moments`)."""
    fits = regression.fits_from_pairs(pairs)
    return _stats_from_fits(
        fits.select("t", F.col("rows").alias("n_bronze"), F.col("n").alias("n_silver"), F.col("n").alias("n_gold"), "mse")
    )


def stats_rows(accepted: DataFrame) -> DataFrame:
    """Per dataset: layer counts, MSE and variance estimate, from one aggregation over accepted rows."""
    return stats_from_moments(stats_moments(accepted))


def _require_gold(stats: DataFrame) -> None:
    if stats.where(F.col("n_gold") > 0).limit(1).count() == 0:
        raise RuntimeError("no gold data: no dataset file has a row that survives cleaning")


def stats_summary(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Write the stats table: per dataset, rows kept per layer, MSE and variance estimate.

    The summary (one row per dataset) is computed once into the shared checkpoint
    folder and checked before anything is written: without gold data the job
    fails and the stored table stays as it was.
    """
    shared_root(spark)
    stats = stats_rows(_accepted(spark, root)).checkpoint(eager=True)
    _require_gold(stats)
    stored = catalog.write_table(
        stats,
        f"{database}.stats",
        comment="Per dataset: layer row counts, regression MSE and noise variance estimate",
        quality="gold",
    )
    return stored.orderBy("t")


def gold_main(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Write gold_main: all gold rows partitioned by t, replacing every partition."""
    gold = layers.gold_from_accepted(_accepted(spark, root))
    stored = catalog.write_table(
        gold,
        f"{database}.gold_main",
        comment="All gold rows of all datasets, partitioned by dataset number t",
        quality="gold",
        partition_by=("t",),
    )
    log.info("gold_main holds %d rows", stored.count())
    return stored.select(*layers.GOLD_COLUMNS, "t")


def medallion_refresh(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Rebuild bronze, silver, gold, stats and gold_main in order; return the stats rows.

    Every table is replaced as a whole, so a rerun after a failure converges to
    the same tables. Fails when no dataset file is found.
    """
    shared_root(spark)
    if _accepted(spark, root).limit(1).count() == 0:
        raise RuntimeError("no dataset<t>.csv file found in the landing rows")
    gold = tabular_layers(spark, root, database)
    bronze = spark.table(f"{database}.bronze")
    silver = spark.table(f"{database}.silver")
    n_bronze = bronze.groupBy(F.col("_t").alias("t")).agg(F.count(F.lit(1)).alias("n_bronze"))
    n_silver = silver.groupBy(F.col("_t").alias("t")).agg(F.count(F.lit(1)).alias("n_silver"))
    fits = regression.grouped_ols(gold).select("t", F.col("n").alias("n_gold"), "mse")
    counts = (
        n_bronze.join(n_silver, "t", "left")
        .join(fits, "t", "left")
        .select("t", "n_bronze", F.coalesce("n_silver", F.lit(0)).alias("n_silver"),
                F.coalesce("n_gold", F.lit(0)).alias("n_gold"), "mse")
    )
    summary = _stats_from_fits(counts).checkpoint(eager=True)
    _require_gold(summary)
    stats = catalog.write_table(
        summary,
        f"{database}.stats",
        comment="Per dataset: layer row counts, regression MSE and noise variance estimate",
        quality="gold",
    )
    catalog.write_table(
        gold,
        f"{database}.gold_main",
        comment="All gold rows of all datasets, partitioned by dataset number t",
        quality="gold",
        partition_by=("t",),
    )
    return stats.orderBy("t")


# ── regression reports ──────────────────────────────────────────────────────


def grouped_ols_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and term: least-squares estimate (0 for redundant features), rank and n."""
    fits = regression.grouped_ols(_gold(spark, root))
    return regression.coefficients_long(fits).select(
        F.col("t").cast("int"), "term", "estimate", F.col("rank").cast("int"), F.col("n").cast("long")
    )


def coefficient_recovery_report(spark: SparkSession, root: str) -> DataFrame:
    """Estimated coefficients beside the generating ones, matched by term name."""
    est = regression.coefficients_long(regression.grouped_ols(_gold(spark, root)))
    truth = spark.createDataFrame(list(TRUE_COEFFICIENTS.items()), "term string, true_value double")
    return est.join(F.broadcast(truth), "term").select(
        F.col("t").cast("int"), "term", "estimate", "true_value", (F.col("estimate") - F.col("true_value")).alias("error")
    )


def fitted_values(spark: SparkSession, root: str) -> DataFrame:
    """Every silver row scored with its dataset's least-squares fit: prediction and residual."""
    gold = _gold(spark, root, keep=("Person_ID",))
    fits = regression.grouped_ols(gold).select("t", "intercept", "coefficients")
    fitted = regression.prediction("coefficients", "intercept")
    return joins.join_per_group(gold, fits, "t").select(
        "Person_ID", "t", "Y", fitted.alias("fitted"), (F.col("Y") - fitted).alias("residual")
    )


def iterative_ols_fit(spark: SparkSession, root: str) -> DataFrame:
    """Conjugate-gradient fit per dataset (at most 200 iterations) against the exact optimum.

    ``mse_fit`` is measured over the data with the iterative coefficients;
    ``mse_opt`` is the exact least mean squared residual.
    """
    gold = _gold(spark, root)
    fits, _ = joins.materialize_small(regression.grouped_ols(gold))
    pred = regression.prediction("cg_coefficients", "cg_intercept")
    mse_fit = (
        joins.join_per_group(gold, fits.select("t", "cg_intercept", "cg_coefficients"), "t")
        .groupBy("t")
        .agg(F.avg((F.col("Y") - pred) * (F.col("Y") - pred)).alias("mse_fit"))
    )
    return fits.join(mse_fit, "t").select(
        F.col("t").cast("int"), F.col("n").cast("long"), F.col("iterations").cast("int"), "mse_fit",
        F.col("mse").alias("mse_opt"),
    )


def variance_growth_fit(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line fit of the rounded var_estimate on t across datasets."""
    stats = stats_rows(_accepted(spark, root)).where(F.col("var_estimate").isNotNull())
    x, y = F.col("t").cast("double"), F.col("var_estimate")
    agg = stats.agg(
        F.count(F.lit(1)).alias("datasets"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )
    enough = F.col("datasets") >= 2
    return agg.select(
        F.col("datasets").cast("long"),
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough, F.col("r2")).alias("r2"),
    )


# ── profiles of the gold layer ──────────────────────────────────────────────


def _unpivot(df: DataFrame, ids: list[str], columns: list[str], fields: list[str]) -> DataFrame:
    """Turn columns ``<field>__<column>`` into one row per column with the given fields."""
    entries = [
        F.struct(F.lit(c).alias("column"), *[F.col(f"{f}__{c}").alias(f) for f in fields]) for c in columns
    ]
    return df.select(*ids, F.explode(F.array(*entries)).alias("e")).select(*ids, "e.*")


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of gold columns per dataset (45 pairs).

    Built from the per-pair moments of the regression pass: r = cov / sqrt(var_a · var_b),
    NULL when fewer than two rows or a column is constant.
    """
    cols = list(layers.GOLD_COLUMNS)
    pairs = regression.pair_moments(_gold(spark, root), "t", cols)
    var = pairs.where(F.col("i") == F.col("j")).select("t", F.col("i").alias("k"), F.col("cov").alias("var"))
    va = var.select("t", F.col("k").alias("i"), F.col("var").alias("var_a"))
    vb = var.select("t", F.col("k").alias("j"), F.col("var").alias("var_b"))
    off = pairs.where(F.col("i") < F.col("j")).join(va, ["t", "i"]).join(vb, ["t", "j"])
    ok = (F.col("n") >= 2) & (F.col("var_a") > 0) & (F.col("var_b") > 0)
    names = F.array(*[F.lit(c) for c in cols])
    return off.select(
        F.col("t").cast("int"),
        F.element_at(names, F.col("i") + 1).alias("column_a"),
        F.element_at(names, F.col("j") + 1).alias("column_b"),
        F.col("n").cast("long"),
        F.when(ok, F.col("cov") / F.sqrt(F.col("var_a") * F.col("var_b"))).alias("r"),
    )


def gold_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and gold column: n, mean, sample standard deviation, min and max."""
    gold = _gold(spark, root)
    cols = list(layers.GOLD_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs += [
            F.avg(c).alias(f"mean__{c}"),
            F.stddev_samp(c).alias(f"stddev__{c}"),
            F.min(c).alias(f"min__{c}"),
            F.max(c).alias(f"max__{c}"),
        ]
    wide = gold.groupBy("t").agg(*aggs)
    long = _unpivot(wide, ["t", "n"], cols, ["mean", "stddev", "min", "max"])
    return long.select(
        F.col("t").cast("int"), "column", F.col("n").cast("long"), "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "min", "max",
    )


# ── data-quality reports on the landing rows ────────────────────────────────


def landing_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per landing file: name check, dataset number, rows, arrival and lateness in days."""
    from refinery.functions.landing import file_name

    files = landing(spark, root).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("landed_at")
    )
    t = dataset_number(F.col("source_file"))
    span_end_micros = (F.lit(ORIGIN_EPOCH_SECONDS) + F.lit(86400 * SPAN_DAYS) * t.cast("long")) * F.lit(1_000_000)
    late = F.floor((F.unix_micros("landed_at") - span_end_micros) / F.lit(86_400_000_000)).cast("int")
    return files.select(
        "source_file",
        file_name(F.col("source_file")).alias("file_name"),
        t.isNotNull().alias("accepted"),
        t.alias("t"),
        F.col("rows").cast("long"),
        "landed_at",
        late.alias("days_late"),
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and raw column: rows, NULLs, NaNs (numeric) and blank texts (text columns)."""
    acc = _accepted(spark, root)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in DATA_COLUMNS:
        col = F.col(c)
        numeric = c in layers.NUMERIC_COLUMNS
        aggs.append(F.count_if(col.isNull()).alias(f"nulls__{c}"))
        aggs.append((F.count_if(F.isnan(col)) if numeric else F.lit(0).cast("long")).alias(f"nans__{c}"))
        blank = is_blank(col)
        aggs.append((F.lit(0).cast("long") if numeric else F.count_if(blank)).alias(f"blanks__{c}"))
    wide = acc.groupBy("t").agg(*aggs)
    long = _unpivot(wide, ["t", "rows"], list(DATA_COLUMNS), ["nulls", "nans", "blanks"])
    return long.select(
        F.col("t").cast("int"), "column", F.col("rows").cast("long"),
        F.col("nulls").cast("long"), F.col("nans").cast("long"), F.col("blanks").cast("long"),
    )


def category_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every raw Edu and Sex value per dataset, its count and whether the encoding knows it."""
    acc = _accepted(spark, root)
    pairs = acc.select(
        "t",
        F.explode(
            F.array(
                F.struct(F.lit("Edu").alias("column"), F.col("Edu").alias("value")),
                F.struct(F.lit("Sex").alias("column"), F.col("Sex").alias("value")),
            )
        ).alias("e"),
    ).select("t", "e.column", "e.value")
    counted = pairs.groupBy("t", "column", "value").agg(F.count(F.lit(1)).alias("rows"))
    known_values = F.when(F.col("column") == "Edu", F.array(*[F.lit(v) for v in layers.EDU_LEVELS])).otherwise(
        F.array(F.lit("M"), F.lit("F"))
    )
    known = F.when(F.col("value").isNotNull(), F.array_contains(known_values, F.col("value")))
    return counted.select(F.col("t").cast("int"), "column", "value", F.col("rows").cast("long"), known.alias("known"))


def date_span_check(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: record dates missing, malformed, outside the dataset's 30-day span."""
    from refinery.functions.landing import span_end, span_start

    acc = _accepted(spark, root)
    day = layers.parse_record_date(F.col("date"))
    checked = acc.select("t", F.col("date"), day.alias("day"))
    outside = (F.col("day") < span_start(F.col("t"))) | (F.col("day") > span_end(F.col("t")))
    return checked.groupBy("t").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.count_if(F.col("date").isNotNull() & F.col("day").isNull()).alias("unparsed"),
        F.count_if(F.col("day").isNotNull() & outside).alias("outside_span"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
    ).select(F.col("t").cast("int"), "rows", "null_date", "unparsed", "outside_span", "min_date", "max_date")


def monthly_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per dataset and record month, with distinct persons."""
    silver = layers.silver_records(layers.bronze_records(landing(spark, root)))
    return silver.groupBy(F.col("_t").alias("t"), "Year", "Month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Person_ID").alias("persons")
    ).select(F.col("t").cast("int"), F.col("Year").cast("int"), F.col("Month").cast("int"), "rows", "persons")


def file_retention_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered dataset file: bronze rows, rows silver keeps and the share kept."""
    acc = _accepted(spark, root, keep=("source_file",))
    per_file = acc.groupBy("source_file", "t").agg(
        F.count(F.lit(1)).alias("n_bronze"), F.count_if(layers.silver_condition()).alias("n_silver")
    )
    return per_file.select(
        "source_file", F.col("t").cast("int"), "n_bronze", "n_silver",
        F.bround(100.0 * F.col("n_silver") / F.col("n_bronze"), 2).alias("pct_silver"),
    )


def layer_lineage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery file: rows at landing, bronze, silver and gold, and the reason for every dropped row.

    Rows are counted by file and reason before they are shuffled, so a file sends
    a handful of counts, whatever its size.
    """
    t = dataset_number(F.col("source_file"))
    reason = F.when(t.isNull(), F.lit("file_name")).otherwise(layers.reject_reason())
    counts = landing(spark, root).groupBy("source_file", t.alias("t"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("landed_at")
    )
    total = F.sum("rows")
    kept = F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("rows"))), F.lit(0).cast("long"))
    dropped = F.when(F.col("reason").isNotNull(), F.struct("reason", "rows"))
    return counts.groupBy("source_file", "t").agg(
        F.max("landed_at").alias("landed_at"),
        total.alias("n_landed"),
        F.when(F.col("t").isNull(), F.lit(0).cast("long")).otherwise(total).alias("n_bronze"),
        kept.alias("n_silver"),
        kept.alias("n_gold"),
        F.array_sort(F.collect_list(dropped)).alias("drops"),
    )


def repeated_person_report(spark: SparkSession, root: str) -> DataFrame:
    """Persons in two or more accepted rows: exact repeats versus corrected re-sends."""
    acc = _accepted(spark, root, keep=("source_file", "landed_at")).where(F.col("Person_ID").isNotNull())
    per_person = acc.groupBy("Person_ID").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.struct(*DATA_COLUMNS)).alias("versions"),
        F.count_distinct("source_file").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per_person.where(F.col("occurrences") >= 2)


def approx_height_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate Height quantiles per dataset (rank error about 1/accuracy)."""
    acc = _accepted(spark, root).where(F.col("Height").isNotNull() & ~F.isnan("Height"))
    qs = F.array(*[F.lit(q) for q in HEIGHT_QUANTILES])
    per_t = acc.groupBy("t").agg(F.percentile_approx("Height", qs, accuracy).alias("hs"))
    return per_t.select(
        F.col("t").cast("int"), F.posexplode("hs").alias("i", "height")
    ).select("t", qs[F.col("i")].alias("q"), "height")


def approx_distinct_persons(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct Person_ID per dataset."""
    acc = _accepted(spark, root)
    return acc.groupBy("t").agg(F.approx_count_distinct("Person_ID", rsd).alias("persons")).select(
        F.col("t").cast("int"), F.col("persons").cast("long")
    )


# ── fault injection, export and per-person merge ───────────────────────────


def _gold_with_keys(spark: SparkSession, root: str) -> DataFrame:
    acc = layers.accepted_rows(landing(spark, root, with_row_key=True), keep=("_row_key",))
    return layers.gold_from_accepted(acc, keep=("_row_key",))


def inject_cell_nulls(spark: SparkSession, root: str, rate: float = faults.NULL_RATE, seed: int = 42) -> DataFrame:
    """Gold rows with each numeric cell blanked independently at ``rate``, reproducibly for ``seed``."""
    gold = _gold_with_keys(spark, root)
    out = faults.inject_nulls(gold, layers.NUMERIC_COLUMNS, "_row_key", rate, seed)
    return out.select(*layers.GOLD_COLUMNS, "t")


def plant_outliers(spark: SparkSession, root: str, seed: int = 42, one_in: int = 100) -> DataFrame:
    """Gold rows with Height replaced by an impossible value in exactly max(1, n // 100) rows per dataset."""
    gold = _gold_with_keys(spark, root)
    return faults.plant_outliers(gold, "_row_key", "Height", "t", one_in, seed).select(*layers.GOLD_COLUMNS, "t")


def dataset_csv_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write accepted rows as CSV under one t=<n>/ folder per dataset (replacing earlier output); read it back."""
    target = folder or table_location(spark, f"{DATABASE}.dataset_csv_export")
    write_dataset_csv(_accepted(spark, root), target)
    return read_dataset_csv(spark, target)


def silver_upsert_by_person(
    spark: SparkSession, root: str, database: str = DATABASE, table: str | None = None
) -> DataFrame:
    """Merge the cleaned deliveries into ``table``: one current row per person.

    Every run adds to what ``table`` already holds. By default each ``root`` has a
    table of its own, so unrelated deliveries never mix.

    The merged table is staged in the shared checkpoint folder before it
    replaces the stored one, because the merge reads the table it rewrites.
    """
    name = f"{database}.{table or table_of_input('silver_by_person', root)}"
    bronze = layers.bronze_records(landing(spark, root), keep=("landed_at", "source_file"))
    incoming = layers.silver_records(bronze, keep=("landed_at", "source_file"))
    existing = spark.table(name) if spark.catalog.tableExists(name) else None
    merged = merge.merge_latest(existing, incoming, "Person_ID")
    if existing is not None:
        shared_root(spark)
        merged = merged.checkpoint(eager=True)
    stored = catalog.write_table(
        merged, name, comment="Latest cleaned row per person across deliveries", quality="silver"
    )
    return stored.select(*layers.SILVER_COLUMNS, "landed_at")


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and first failed cleaning rule: rows dropped and their share of the dataset's bronze rows.

    A compact feed for a data-loss dashboard; one scan and one aggregation, combined map-side.
    Kept rows are counted with a null reason, so that the counts of a dataset add up to its bronze rows.
    """
    flagged = _accepted(spark, root).select("t", layers.reject_reason().alias("reason"))
    per_reason = flagged.groupBy("t", "reason").agg(F.count(F.lit(1)).alias("rows"))
    per_reason = per_reason.withColumn("n_bronze", F.sum("rows").over(Window.partitionBy("t")))
    return per_reason.where(F.col("reason").isNotNull()).select(
        F.col("t").cast("int"), "reason", "rows",
        F.bround(100.0 * F.col("rows") / F.col("n_bronze"), 2).alias("pct_of_bronze"),
    )

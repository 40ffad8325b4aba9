"""Behaviour under awkward layouts: many batches, failed writes, other time zones, empty first batches."""

from __future__ import annotations

import datetime as dt
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.functions.landing import dataset_number
from refinery.operators import layers, search
from refinery.sources import catalog
from refinery.sources.landing import DATA_COLUMNS, LANDING_SCHEMA, read_landing_table


def _vectors(spark, n, name, seed):
    mat = np.random.default_rng(seed).standard_normal((n, 16))
    mat /= np.linalg.norm(mat, axis=1, keepdims=True)
    return spark.createDataFrame([(i if name == "question_id" else f"c{i:05d}", row.tolist()) for i, row in enumerate(mat)],
                                 f"{name} {'long' if name == 'question_id' else 'string'}, embedding array<double>")


def test_approximate_search_ignores_batches_and_partitions(spark):
    questions, chunks = _vectors(spark, 10, "question_id", 1), _vectors(spark, 3000, "chunk_id", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        one = search.top_k_binary(questions, chunks.coalesce(1)).collect()
        many = search.top_k_binary(questions, chunks.repartition(8), queries_per_block=3).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    key = lambda rows: sorted((r.question_id, r.rank, r.chunk_id) for r in rows)
    assert key(one) == key(many)
    worst = {r.question_id: r.score for r in search.top_k_exact(questions, chunks).where("rank = 5").collect()}
    assert np.mean([r.score >= worst[r.question_id] - 1e-12 for r in one]) >= 0.9


def test_approximate_search_keeps_its_recall_in_a_larger_corpus(spark):
    rng = np.random.default_rng(0)
    buckets = np.bincount(rng.integers(0, 64, 2999), 1 / np.arange(1, 3000), 64)  # word frequencies, hashed

    def texts(n, words, name, kind):
        mat = rng.multinomial(words, buckets / buckets.sum(), n).astype(float)
        mat /= np.linalg.norm(mat, axis=1, keepdims=True)
        ids = range(n) if kind == "long" else [f"c{i:05d}" for i in range(n)]
        return spark.createDataFrame(list(zip(ids, mat.tolist())), f"{name} {kind}, embedding array<double>")

    questions, chunks = texts(30, 10, "question_id", "long"), texts(40_000, 150, "chunk_id", "string").repartition(8)
    worst = {r.question_id: r.score for r in search.top_k_exact(questions, chunks).where("rank = 5").collect()}
    good = lambda **given: np.mean([r.score >= worst[r.question_id] - 1e-12 for r in search.top_k_binary(questions, chunks, **given).collect()])
    assert good(candidates=100) < 0.9 <= good()


def test_failed_write_keeps_the_old_table(spark):
    catalog.write_table(spark.range(3), "repairs.kept")
    broken = spark.range(5).withColumn("x", F.when(F.col("id") == 4, F.raise_error(F.lit("broken"))).cast("int"))
    with pytest.raises(Exception, match="broken"):
        catalog.write_table(broken, "repairs.kept")
    assert spark.table("repairs.kept").count() == 3
    assert catalog.write_table(spark.table("repairs.kept").where("id > 0"), "repairs.kept").count() == 2


def test_ingest_time_does_not_depend_on_the_local_time_zone(spark):
    row = ("/landing/drop_1/dataset1.csv", dt.datetime(2024, 1, 1), *[None] * len(DATA_COLUMNS))
    zone = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        stored = layers.bronze_records(spark.createDataFrame([row], LANDING_SCHEMA)).select(F.unix_seconds("_ingestion_ts")).first()[0]
        assert abs(stored - time.time()) < 300
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()


def test_dataset_number_too_large_names_the_file(spark):
    files = spark.createDataFrame([("/d/dataset7.csv",), ("/d/dataset99999999999.csv",)], "f string")
    with pytest.raises(Exception, match="dataset99999999999"):
        files.select(dataset_number(F.col("f"))).collect()


def test_row_keys_follow_content_not_files(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/measurements.parquet").limit(500)
    rows = rows.unionByName(rows.limit(20))
    rows.coalesce(1).write.parquet(str(tmp_path / "one"))
    rows.repartition(3).write.parquet(str(tmp_path / "three"))
    one, three = (sorted(r[0] for r in read_landing_table(spark, str(tmp_path / p), True).select("_row_key").collect()) for p in ("one", "three"))
    assert one == three and len(set(one)) == len(one)


def test_few_candidates_leave_their_partitions(spark):
    draw = np.random.default_rng(2)
    codes = [(f"i{i}", draw.integers(0, 256, 64, dtype=np.uint8).tobytes()) for i in range(4000)]
    rows = spark.createDataFrame(codes, "item string, code binary")
    ids, asked = np.array([7, 9]), np.stack([np.frombuffer(c, dtype=np.uint8) for _, c in codes[:2]])
    for partitions in (8, 100):
        sent = search.near_items(rows.repartition(partitions), ids, asked, 100).groupBy("qid").count().collect()
        assert len(sent) == 2 and all(100 <= r["count"] <= 160 for r in sent)

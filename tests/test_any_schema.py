"""Layers and statistics of CSV files whose columns are not known beforehand."""

from __future__ import annotations

import numpy as np
import pytest

from refinery.plans.any_schema import any_schema_refresh


def _write(folder, name, header, rows):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *[",".join("" if v is None else str(v) for v in r) for r in rows]]) + "\n")


def test_every_numeric_column_becomes_a_feature(spark, tmp_path):
    draw = np.random.default_rng(1)
    a = draw.normal(50, 5, (80, 3)).round(3)
    first = [[*r, "MSc" if i % 3 else "Ba", f"{i:03d}", round(r[0] - r[1] + draw.normal(), 3)] for i, r in enumerate(a.tolist())]
    first[0][1] = None  # not complete
    first[1][0] = 500.0  # impossible height
    _write(tmp_path, "drop one/dataset1.csv", "Height,Pulse,Steps,Edu,Person_ID,Y", first)
    second = [[i, i * i % 7, "red" if i % 2 else "blue", 2.0 * i + i % 3] for i in range(20)]
    _write(tmp_path, "drop2/dataset2.csv", "Floors,Rooms,Colour,Y", second[:12])
    _write(tmp_path, "drop3/dataset02.csv", "Floors,Colour,Y", [[r[0], r[2], r[3]] for r in second[12:]])
    _write(tmp_path, "drop3/dataset3.csv", "Floors,Rooms,Colour,Y", [[None, 1, "red", 2]])
    _write(tmp_path, "drop3/other.csv", "Whatever", [[1]])
    stats = {r["t"]: r for r in any_schema_refresh(spark, str(tmp_path), "any_test").collect()}
    assert set(stats) == {1, 2, 3}

    kept = first[2:]
    design = np.array([[1, *r[:3], r[3] == "MSc", r[3] == "Ba"] for r in kept], dtype=float)
    target = np.array([r[5] for r in kept])
    error = float(np.mean((target - design @ np.linalg.lstsq(design, target, rcond=None)[0]) ** 2))
    assert stats[1]["features"] == ["Height", "Pulse", "Steps", "Edu_MSc", "Edu_Ba", "Edu_PhD"]
    assert (stats[1]["n_bronze"], stats[1]["n_gold"]) == (80, 78)
    assert stats[1]["mse"] == pytest.approx(error, abs=1e-4)
    assert stats[1]["var_estimate"] == pytest.approx(stats[1]["mse"] * 78 / 72, abs=1e-4)

    # The files of dataset 2 share one numeric column beside the target.
    x, y = np.array([r[0] for r in second], dtype=float), np.array([r[3] for r in second])
    assert stats[2]["features"] == ["Floors"]
    assert stats[2]["mse"] == pytest.approx(float(np.mean((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2)), abs=1e-4)
    assert (stats[3]["n_bronze"], stats[3]["n_gold"], stats[3]["mse"], stats[3]["var_estimate"]) == (1, 0, None, None)

    bronze = spark.table("any_test.bronze")
    assert {"Pulse", "Rooms", "Colour", "Person_ID"} <= set(bronze.columns)
    assert bronze.where("Person_ID = '007'").count() == 1


def test_missing_target_is_an_error(spark, tmp_path):
    _write(tmp_path, "dataset1.csv", "Height,Pulse", [[50, 60]])
    with pytest.raises(ValueError, match="no numeric column Y"):
        any_schema_refresh(spark, str(tmp_path), "any_test")
    with pytest.raises(RuntimeError, match="no dataset file"):
        _write(tmp_path / "b", "notes.csv", "Y", [[1]])
        any_schema_refresh(spark, str(tmp_path / "b"), "any_test")

"""Model suite checks on small frames built here (all made up)."""

import math

import numpy as np
import pytest


def frame_from(spark, x, y, scored_x):
    rows = [(f"S{i % 7}", 1000 + i, [float(v) for v in xi], int(yi), True, False, 0.0, 0.0)
            for i, (xi, yi) in enumerate(zip(x, y))]
    rows += [(f"Q{i % 5}", 5000 + i, [float(v) for v in xi], None, False, True, 0.0, 0.0)
             for i, xi in enumerate(scored_x)]
    return spark.createDataFrame(rows, "symbol string, qidx int, features array<double>, up int, is_train boolean, "
                                       "is_scored boolean, current double, next double")


@pytest.fixture(scope="module")
def clusters(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(-2, 0.5, size=(60, 8))
    b = rng.normal(2, 0.5, size=(40, 8))
    x = np.vstack([a, b])
    y = np.array([0] * 60 + [1] * 40)
    sx = np.vstack([rng.normal(-2, 0.5, size=(15, 8)), rng.normal(2, 0.5, size=(15, 8))])
    sy = np.array([0] * 15 + [1] * 15)
    return frame_from(spark, x, y, sx).cache(), x, y, sx, sy


def accuracy(scores, sy):
    rows = sorted(scores.collect(), key=lambda r: r["qidx"])
    pred = np.array([r["p_up"] >= 0.5 for r in rows]).astype(int)
    assert all(0.0 <= r["p_up"] <= 1.0 for r in rows)
    return (pred == sy).mean()


def test_model_selection_picks_lowest_rmse_then_name(spark):
    from ledgerflow.plans.modelling import select_models
    frame = spark.createDataFrame([("A", 1, 1, 110.0), ("A", 2, 0, 90.0), ("B", 1, 1, 10.0)],
                                  "symbol string, qidx int, up int, next double")
    outs = spark.createDataFrame(
        [("A", 1, "m2", 0.9, 110.0), ("A", 2, "m2", 0.2, 100.0), ("A", 1, "m1", 0.1, 100.0), ("A", 2, "m1", 0.1, 90.0),
         ("B", 1, "zz", 0.6, 12.0), ("B", 1, "aa", 0.4, 8.0), ("C", 1, "m1", 0.5, 1.0)],
        "symbol string, qidx int, model string, p_up double, prediction double")
    got = {r["symbol"]: r for r in select_models(outs, frame).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"]["ml_model_used"] == "m1" and got["A"]["best_rmse"] == pytest.approx(math.sqrt(50))
    assert got["B"]["ml_model_used"] == "aa" and got["B"]["n_models"] == 2

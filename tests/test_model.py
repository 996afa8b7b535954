"""ALS training: the per-user optimality law, quality on planted data, publish and reload."""

from __future__ import annotations

import numpy as np
import pytest
from cinerank.operators import scoring


def test_best_rank_ties_and_nulls(spark):
    t = spark.createDataFrame([(2, 1.0, 5), (4, 1.0, 5), (8, None, 0)],
                              "rank int, rmse double, n_scored long")
    got = {r["rank"]: r.is_best for r in scoring.mark_best(t).collect()}
    assert got == {2: True, 4: False, 8: False}
    none = spark.createDataFrame([(2, None, 0)], "rank int, rmse double, n_scored long")
    assert [r.is_best for r in scoring.mark_best(none).collect()] == [False]

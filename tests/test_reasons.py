"""The reason for each recommendation."""

from __future__ import annotations

from cinerank.operators.reasons import explain_recommendations


def test_reasons_of_odd_lists(spark):
    recs = [(1, 1, 10), (1, 1, 10), (1, 2, 11), (1, 3, 12), (2, 1, 10), (3, 1, 10), (None, 1, 10)]
    # User 1 likes two movies that are equally similar, one without a vector and one not in the catalog.
    # User 2 likes none well enough, user 3 only an opposite one.
    ratings = [(1, 21, 4.0), (1, 20, 5.0), (1, 23, 5.0), (1, 24, 5.0), (2, 20, 3.5), (3, 22, 4.0), (None, 20, 5.0)]
    vectors = {10: [1.0, 0.0], 11: [0.0, 0.0], 20: [2.0, 0.0], 21: [4.0, 0.0], 22: [-1.0, 0.0], 24: [1.0, 0.0]}
    df = explain_recommendations(
        spark.createDataFrame(recs, "user_id long, position int, item_id long"),
        spark.createDataFrame(ratings, "user_id long, item_id long, rating double"),
        spark.createDataFrame([(n,) for n in (10, 11, 12, 20, 21, 22, 23)], "item_id long"),
        spark.createDataFrame([("item", n, v) for n, v in vectors.items()], "side string, id long, features array<float>"))
    assert sorted(map(tuple, df.collect()), key=str) == [
        (1, 1, 10, 20, 1.0), (1, 2, 11, None, None), (1, 3, 12, None, None), (2, 1, 10, None, None),
        (3, 1, 10, 22, -1.0), (None, 1, 10, None, None)]
    # No recommendation is multiplied by the user's liked movies before the best one is known.
    assert "Generate" not in df._jdf.queryExecution().executedPlan().toString()

"""Each job against its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import pytest

from cinerank import jobs
from cinerank.operators import (catalog, clicks, ratings,
                                scoring)
from tests.conftest import assert_matches_sql


STREAM_CASES = [
    (jobs.rating_stream_job, clicks.RATING_UPSERT_SQL),
    (jobs.stream_item_stats_job, clicks.ITEM_STATS_AFTER_UPSERT_SQL),
    (jobs.stream_rejects_job, clicks.STREAM_REJECTS_SQL),
    (jobs.hourly_rating_activity_job, clicks.HOURLY_RATING_ACTIVITY_SQL),
    (jobs.factor_validation_job, catalog.FACTOR_VALIDATION_SQL),
    (jobs.catalog_ingest_job, catalog.CATALOG_INGEST_SQL),
    (jobs.best_rank_job, scoring.BEST_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_and_model_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)

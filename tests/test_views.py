"""Stages registered as SQL views return what their jobs return."""

from __future__ import annotations

from feedpulse import jobs
from feedpulse.plans.views import register_views
from tests.compare import assert_same_rows


def test_views_match_jobs_and_join_in_sql(spark, sf001):
    names = register_views(spark, sf001, prefix="fp_")
    assert {"fp_audit_lines", "fp_canonical_entities", "fp_health_observed", "fp_health_asof"} <= set(names)
    for name in ("health_observed", "feed_health_live", "ingestion_lag"):
        expected = getattr(jobs, name)(spark, sf001).toPandas()
        got = spark.sql(f"SELECT * FROM fp_{name}")
        # each run stamps its own build time and id
        assert_same_rows(got, expected, [c for c in got.columns if c not in ("model_built_ts_utc", "run_id")])
    # later SQL can combine stages: as-of buckets rated worse than the live view
    joined = spark.sql("""
        SELECT a.feed_type, count(*) AS n FROM fp_health_asof a
        JOIN fp_feed_health_live l ON l.feed_type = a.feed_type
        WHERE a.health_status <> 'OK' GROUP BY a.feed_type""")
    assert joined.columns == ["feed_type", "n"]
    assert joined.count() <= spark.table("fp_feed_health_live").count()

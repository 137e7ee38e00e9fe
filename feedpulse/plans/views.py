"""Named views over one data folder, for Spark SQL users.

Each stage of the pipeline is registered as a temporary view under its job
name, so later SQL can scan and join it::

    register_views(spark, "/data/feeds")
    spark.sql("SELECT feed_type, health_status FROM health_asof WHERE health_status <> 'OK'")

Views are lazy plans.  The shared stored tables they read (parsed lines,
minute facts) are built once per session, on registration.  Jobs that replay
the build schedule are not registered: they write their own targets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

from feedpulse import jobs
from feedpulse.inputs import Inputs

# the stages, in pipeline order; those measured against a clock take ``now``
STAGES = ("canonical_entities", "bad_audit_lines", "staging_entities", "minute_facts", "bucket_rollup",
          "health_observed")
TIMED_STAGES = ("ingestion_freshness", "source_freshness", "feed_health_live", "health_asof")


def register_views(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None,
                   prefix: str = "") -> list[str]:
    """Register the input tables and every stage as temporary views; return their names."""
    inp = Inputs(spark, data_dir)
    views = {
        "audit_lines": inp.audit_lines(),
        "feed_thresholds": inp.thresholds(),
        "build_schedule": inp.schedule(),
        "ingestion_lag": jobs.ingestion_lag(spark, data_dir),
    }
    for name in STAGES:
        views[name] = getattr(jobs, name)(spark, data_dir)
    for name in TIMED_STAGES:
        views[name] = getattr(jobs, name)(spark, data_dir, now)
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]

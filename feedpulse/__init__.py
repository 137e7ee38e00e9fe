"""feedpulse: feed-health analytics for polled real-time transit feeds, on Spark.

Raw snapshots become an append-only audit log; the log is normalised to UTC,
rolled up to minute and five-minute facts, and every feed is rated OK, WARN or
FAIL against per-feed staleness and lag limits.  Everything is a DataFrame
transformation, so Catalyst plans the work and the cluster runs it.

Sub-packages:

* ``sources``   – readers and writers at the edges (tables, JSON lines, CSV, protobuf).
* ``functions`` – column expressions shared by the operators (time, rating).
* ``operators`` – DataFrame -> DataFrame building blocks (canonical rows, facts,
  health variants, metrics, data-quality checks, monitoring reports).
* ``plans``     – table maintenance and scheduled builds (upsert, window
  replacement, incremental and rebuild replays).
* ``streaming`` – Structured Streaming versions of loading and rollups.
* ``jobs``      – one callable per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

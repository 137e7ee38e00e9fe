"""The health classifier shared by the three health variants.

First match wins: fetch staleness FAIL, source staleness FAIL, lag WARN,
otherwise OK.  Comparisons are strict ``>`` and a comparison with a null is
false, so missing ages or limits fall through.

* ``live``     – healthy issue is ``'none'``.
* ``observed`` – any null limit makes the status FAIL first, while the issue
  ``missing_thresholds`` is checked last; healthy issue is null.
* ``asof``     – healthy issue is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FETCH_AGE = "seconds_since_last_fetch"
SOURCE_AGE = "seconds_source_stale"
LAG = "seconds_ingestion_lag"
MAX_FETCH = "max_ingestion_staleness_s"
MAX_SOURCE = "max_source_staleness_s"
MAX_LAG = "max_ingestion_lag_s"
LIMIT_COLUMNS = (MAX_FETCH, MAX_SOURCE, MAX_LAG)

VARIANTS = ("live", "observed", "asof")


def _gt(a: str, b: str) -> Column:
    # null-safe "strictly greater": null comparisons count as false
    return F.coalesce(F.col(a) > F.col(b), F.lit(False))


def _any_limit_null() -> Column:
    return F.col(MAX_FETCH).isNull() | F.col(MAX_SOURCE).isNull() | F.col(MAX_LAG).isNull()


def health_status(variant: str = "asof") -> Column:
    if variant not in VARIANTS:
        raise ValueError(f"unknown variant {variant!r}")
    rule = (
        F.when(_gt(FETCH_AGE, MAX_FETCH), F.lit("FAIL"))
        .when(_gt(SOURCE_AGE, MAX_SOURCE), F.lit("FAIL"))
        .when(_gt(LAG, MAX_LAG), F.lit("WARN"))
        .otherwise(F.lit("OK"))
    )
    if variant == "observed":
        rule = F.when(_any_limit_null(), F.lit("FAIL")).otherwise(rule)
    return rule


def primary_issue(variant: str = "asof") -> Column:
    if variant not in VARIANTS:
        raise ValueError(f"unknown variant {variant!r}")
    rule = (
        F.when(_gt(FETCH_AGE, MAX_FETCH), F.lit("pipeline_stale"))
        .when(_gt(SOURCE_AGE, MAX_SOURCE), F.lit("source_stale"))
        .when(_gt(LAG, MAX_LAG), F.lit("ingestion_lag_high"))
    )
    if variant == "observed":
        rule = rule.when(_any_limit_null(), F.lit("missing_thresholds"))
    if variant == "live":
        return rule.otherwise(F.lit("none"))
    return rule.otherwise(F.lit(None).cast("string"))

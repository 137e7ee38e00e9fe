"""Payload rules, stop predictions and alert histories on lines made up for the tests."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from feedpulse import jobs
from feedpulse.operators.canonical import canonical_entities
from feedpulse.sources import tables


def trip(*stops, **more):
    return {"trip_update": {"trip": {"trip_id": "T", "start_date": "20250101"}, "stop_time_update": list(stops)} | more}


# ---------------------------------------------------------------- alerts

def plain_history(rows):
    """The versions of each alert, walking through all snapshots."""
    said, order = defaultdict(dict), sorted({r.fetch_ts_utc for r in rows})
    for r in sorted(rows, key=lambda r: (r.filename.encode(), r.file_row_number, r.load_ts)):
        if r.entity_id:
            said[r.entity_id][r.fetch_ts_utc] = json.loads(r.raw).get("payload")
    out = []
    for alert, by_time in said.items():
        version, start = 0, None
        for n, t in enumerate(order):
            if t not in by_time:
                continue
            if n == 0 or order[n - 1] not in by_time or by_time[order[n - 1]] != by_time[t]:
                version, start = version + 1, n
            after = order[n + 1] if n + 1 < len(order) else None
            if after is None or after not in by_time or by_time[after] != by_time[t]:
                alert_said = (by_time[t] or {}).get("alert", {})
                texts = alert_said.get("header_text", {}).get("translation") or [{}]
                ending = after and ("revised" if after in by_time else "withdrawn")
                out.append((alert, version, order[start], t, n - start + 1, after, ending, alert_said.get("effect"), texts[0].get("text")))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_alert_history_of_landed_lines(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = canonical_entities(tables.read_table(spark, data_dir, tables.ALERT_LINES)).collect()
    got = sorted((tuple(r) for r in jobs.service_alert_history(spark, data_dir).collect()), key=str)
    assert got == plain_history(rows) and {r[6] for r in got} >= {"revised", "withdrawn", None}

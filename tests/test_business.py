"""Planning jobs against expected-result SQL, union-find and minute-by-minute counts."""

from __future__ import annotations

import datetime as dt

import pytest
from leadlens.operators import customers as U
from leadlens.plans import leads


def test_peak_counts_events_that_overlap(spark):
    day = dt.datetime(2024, 5, 1, 9)
    # Made-up events: two meet for an hour, one follows at once, one has no hours, one runs past midnight.
    rows = [("a", day, 2, "1:00 PM", 3.0), ("a", day, 3, "3:00 PM", 1.0), ("a", day, 4, "4:00 PM", 2.0),
            ("a", day, 9, None, None), ("b", day, 1, None, None), ("c", day, 5, "11:00 PM", 4.0)]
    events = spark.createDataFrame(rows, "region string, event_date timestamp_ntz, bartenders_needed long, "
                                         "service_start_time string, service_hours double")
    got = {r["region"]: (r["events"], r["bartenders"], r["peak_bartenders"]) for r in U.peak_staffing(events).collect()}
    assert got == {"a": (4, 18, 5), "b": (1, 1, 0), "c": (1, 5, 5)}

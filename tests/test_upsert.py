"""The merged leads and bookings tables against their expected-result SQL and edge rows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from compare import assert_same, duck
from leadlens.operators.upsert import ARRIVAL, LEAD_EXPORT_COLUMNS, LEAD_FIELDS, LEAD_KEY_PREFIXES, typed_rows, upsert_leads
from leadlens.plans import ingest
from leadlens.plans.sql_base import BOOKINGS_SQL, LEADS_SQL
from leadlens.sources.tables import load


def test_leads_match_expected_sql(spark, sf001):
    assert_same(ingest.upsert_lead_rows(spark, sf001), duck(sf001), LEADS_SQL)


def test_bookings_match_expected_sql(spark, sf001):
    assert_same(ingest.upsert_booking_rows(spark, sf001), duck(sf001), BOOKINGS_SQL)


def test_odd_tables_match_expected_sql(spark, odd):
    assert_same(ingest.upsert_lead_rows(spark, odd), duck(odd), LEADS_SQL)
    assert_same(ingest.upsert_booking_rows(spark, odd), duck(odd), BOOKINGS_SQL)


def test_rerun_changes_nothing(spark, sf0001):
    a = ingest.upsert_lead_rows(spark, sf0001)
    b = ingest.upsert_lead_rows(spark, sf0001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _rows(spark, rows):
    cols = ["export_id", "line_no", "exported_at", "loaded_at", "box_key", "name", "city",
            "number_of_guests", "status", "inquiry_date", "budget"]
    full = [dict(zip(cols, r)) for r in rows]
    schema = ("export_id long, line_no long, exported_at timestamp_ntz, loaded_at timestamp_ntz, "
              "box_key string, name string, city string, number_of_guests string, status string, "
              "inquiry_date string, budget string")
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema)
    for c in ["inquiry_date", "lead_trigger", "event_date", "booking_type", "days_since_inquiry",
              "days_until_event", "state", "bartenders_needed", "total_serve_time", "total_bartender_time",
              "service_start_time", "service_end_time", "marketing_source", "referral_source",
              "first_name", "last_name", "email", "phone_number"]:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def test_field_by_field_merge_and_keys(spark):
    t0 = dt.datetime(2024, 1, 1)
    t1 = dt.datetime(2024, 1, 2)
    df = _rows(spark, [
        (1, 2, t0, t0, "BK-1", "BK-1 Texas - A", "Austin", "10", "Lead", "2024-01-01 10:00:00", "$1,250.50"),
        (2, 2, t1, t1, " BK-1 ", None, None, "20.0", " Definite ", "TBD", "n/a"),
        (2, 2, t1, t1, " BK-1 ", None, None, "20.0", " Definite ", "TBD", "n/a"),   # delivered twice
        (2, 3, t1, t1, None, "x BK-00042 Texas", "Waco", "approx 100", None, "01/05/2022 3:45 PM", None),
        (2, 4, t1, t1, "  ", "no key here", None, None, None, None, None),
    ])
    out = {r["box_key"]: r for r in upsert_leads(df).collect()}
    assert set(out) - {"BK-1", "BK-00042"} and len(out) == 3
    bk1 = out["BK-1"]
    assert bk1["city"] == "Austin" and bk1["number_of_guests"] == 20
    assert bk1["status"] == " Definite " and bk1["budget"] == 1250.5
    assert bk1["inquiry_date"] == dt.datetime(2024, 1, 1, 10) and bk1["last_loaded_at"] == t1
    assert out["BK-00042"]["inquiry_date"] == dt.datetime(2022, 1, 5, 15, 45)
    assert out["BK-00042"]["number_of_guests"] is None
    gen = [k for k in out if k.startswith("GEN-")]
    assert len(gen) == 1


def test_typing_is_short_enough_to_be_compiled(spark, sf0001, capsys):
    """The JVM compiles no method of over 8000 bytes."""
    typed_rows(load(spark, sf0001, "lead_rows"), LEAD_FIELDS, LEAD_KEY_PREFIXES, LEAD_EXPORT_COLUMNS, extra=ARRIVAL).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000

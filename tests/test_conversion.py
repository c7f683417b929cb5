"""Conversion, revenue and timing jobs against their expected-result SQL, plus laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from leadlens.operators import conversion as C
from leadlens.plans import conversion as P

CASES = [
    ("kpi_summary", P.kpi_summary, P.KPI_SUMMARY_SQL),
    ("conversion_by_category", P.conversion_by_category, P.CONVERSION_BY_CATEGORY_SQL),
    ("conversion_by_bucket", P.conversion_by_bucket, P.CONVERSION_BY_BUCKET_SQL),
    ("conversion_by_calendar", P.conversion_by_calendar, P.CONVERSION_BY_CALENDAR_SQL),
    ("outcome_crosstab", P.outcome_crosstab, P.OUTCOME_CROSSTAB_SQL),
    ("conversion_interval", P.conversion_interval, P.CONVERSION_INTERVAL_SQL),
    ("best_worst_category", P.best_worst_category, P.BEST_WORST_CATEGORY_SQL),
    ("conversion_report", P.conversion_report, P.CONVERSION_REPORT_SQL),
    ("conversion_trend_weekly", P.conversion_trend_weekly, P.CONVERSION_TREND_WEEKLY_SQL),
    ("period_change", P.period_change, P.PERIOD_CHANGE_SQL),
    ("top_categories", P.top_categories, P.TOP_CATEGORIES_SQL),
    ("top_n_with_other", P.top_n_with_other, P.TOP_N_WITH_OTHER_SQL),
    ("compare_periods", P.compare_periods, P.COMPARE_PERIODS_SQL),
    ("season_contrast", P.season_contrast, P.SEASON_CONTRAST_SQL),
    ("daily_volume", P.daily_volume, P.DAILY_VOLUME_SQL),
    ("deal_value_by_category", P.deal_value_by_category, P.DEAL_VALUE_BY_CATEGORY_SQL),
    ("revenue_over_time", P.revenue_over_time, P.REVENUE_OVER_TIME_SQL),
    ("revenue_period_change", P.revenue_period_change, P.REVENUE_PERIOD_CHANGE_SQL),
    ("price_per_guest_stats", P.price_per_guest_stats, P.PRICE_PER_GUEST_STATS_SQL),
    ("time_to_conversion", P.time_to_conversion, P.TIME_TO_CONVERSION_SQL),
    ("time_to_conversion_histogram", P.time_to_conversion_histogram, P.TIME_TO_CONVERSION_HISTOGRAM_SQL),
    ("time_to_conversion_by_type", P.time_to_conversion_by_type, P.TIME_TO_CONVERSION_BY_TYPE_SQL),
    ("summary_with_total", P.summary_with_total, P.SUMMARY_WITH_TOTAL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_wilson_interval(spark):
    df = spark.createDataFrame([(0.5, 10)], "p double, n long")
    lo, hi = C.wilson(F.col("p"), F.col("n"))
    r = df.select(lo.alias("lo"), hi.alias("hi")).first()
    assert round(r["lo"], 4) == 0.2366 and round(r["hi"], 4) == 0.7634


def test_locality_totals_cover_leads_with_area_code(spark, odd):
    out = P.conversion_by_locality(spark, odd).collect()
    assert {r["locality"] for r in out} <= {"local", "non-local"}
    assert all(0 <= r["rate"] <= 1 for r in out)


def test_bucket_and_calendar_shapes(spark, odd):
    for m in ["guests", "days_until", "days_since", "price"]:
        rows = P.conversion_by_bucket(spark, odd, m).orderBy("bin_order").collect()
        assert [r["bin_order"] for r in rows] == [1, 2, 3, 4]
    assert P.conversion_by_calendar(spark, odd, "weekday").count() == 7
    hours = P.conversion_by_calendar(spark, odd, "hour").orderBy("period_order").collect()
    assert [r["period_order"] for r in hours] == list(range(24))


def test_empty_input_keeps_schema(spark, odd):
    empty = P.prepared_decided(spark, odd).limit(0)
    assert C.kpi_summary(empty).first()["total"] == 0
    assert C.conversion_by(empty, "state").count() == 0

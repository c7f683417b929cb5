"""Results follow the tables as they are now, and interrupted or repeated work does no harm."""

from __future__ import annotations

import datetime as dt

import pytest

from leadlens.functions.parse import parse_count, parse_number
from leadlens.functions.text import email_norm, outcome
from leadlens.operators import scoring
from leadlens.sources import store
from leadlens.sources.io import export_csv
from leadlens.streaming import lead_upsert


def test_scorecard_adds_nothing_for_missing_values(spark):
    columns = ("key int, number_of_guests long, days_until_event long, price_per_guest double, bartenders_needed long, "
               "referral_tier int, total_serve_time double, staff_ratio double, event_date date, inquiry_date date, "
               "is_corporate int, phone_local boolean, days_since_inquiry long, marketing_source string")
    full = (1, 50, None, 500.0, None, 3, None, None, None, None, 1, None, 30, "Radio")
    leads = spark.createDataFrame([full, (2, *[None] * 13)], columns)
    card = [("number_of_guests", "positive", 4), ("price_per_guest", "positive", 2), ("days_since_inquiry", "negative", 2),
            ("marketing_source=Radio", "positive", 1), ("marketing_source=Fair", "positive", 1)]
    got = {r["key"]: (r["score"], r["pct"]) for r in scoring.apply_scorecard(leads, card).collect()}
    assert got == {1: (pytest.approx(2 + 2 - 1 + 1), pytest.approx(40)), 2: (0, 0)}
    with pytest.raises(ValueError):
        scoring.apply_scorecard(leads, [("shoe_size", "positive", 1)])


def test_category_without_wins_has_the_default_half_life(spark):
    rows = [("won", 1, 10)] * 6 + [("lost", 0, 50)] * 6
    got = scoring.category_half_lives(spark.createDataFrame(rows, "clean_booking_type string, outcome int, days_since_inquiry int"))
    assert {r["category"]: (r["half_life"], r["won_leads"]) for r in got.collect()} == {
        "won": (12.0, 6), "lost": (30.0, 0), "__default__": (10.0, 6)}


def test_only_numbers_are_numbers_and_white_space_is_trimmed(spark):
    texts = ["NaN", "Infinity", "30d", "$1,250.50", "1e3", " 7\t", "-2", ".", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [None, None, None, 1250.5, 1000.0, 7.0, -2.0, None, None]
    assert df.where("t = 'NaN'").select(parse_count("t")).first()[0] is None
    other = spark.createDataFrame([("Definite\t", "A@b.example\r\n")], "s string, e string")
    assert tuple(other.select(outcome("s"), email_norm("e")).first()) == (1, "a@b.example")


def test_csv_export_gives_the_same_values_back(spark, tmp_path):
    when = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    rows = [("a", "  padded\t", when), ("b", 'say "hi", then\nleave\r\nnow \\', when), ("c", None, None)]
    df = spark.createDataFrame(rows, "box_key string, note string, at timestamp_ntz")
    got = export_csv(df, str(tmp_path / "csv"))
    assert [(r.box_key, r.note, r.at) for r in got.orderBy("line_no").collect()] == rows


def test_stopped_batch_can_be_repeated(spark, sf0001, tmp_path):
    batch, root = spark.read.parquet(f"{sf0001}/lead_rows.parquet").limit(50), str(tmp_path / "state")
    half = tmp_path / "state" / "deltas" / f"v={lead_upsert._version(0)}"
    half.mkdir(parents=True)
    (half / "part-0").write_text("half a file")
    write = lead_upsert.make_batch_writer(root)
    write(batch, 0)
    write(batch, 0)
    assert len(store.versions(spark, f"{root}/deltas")) == 1
    assert lead_upsert.current_state(spark, root).count() > 0

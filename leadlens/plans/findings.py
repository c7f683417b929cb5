"""The whole preparation job and the findings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import conversion as C
from leadlens.operators import evaluation, joins, prepare, scoring, stats, timing
from leadlens.plans import inputs
from leadlens.plans.quality import TARGET_FEATURES
from leadlens.plans.scoring import weighted_scores
from leadlens.session import materialize, shared_dir
from leadlens.sources import store

PREPARED_TABLE = "prepared_leads"


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead typed, keyed, merged, joined to its booking, labelled, derived, graded and bucketed."""
    df = joins.enrich_with_bookings(inputs.labelled(spark, data_dir), inputs.bookings(spark, data_dir))
    df = prepare.row_completeness(df)
    df = prepare.add_durations(df)
    df = prepare.add_calendar(df)
    df = prepare.add_ratios(df)
    df = prepare.add_service_hours(df)
    df = prepare.add_keyword_features(df)
    df = prepare.add_clean_booking_type(df)
    df = prepare.add_event_category(df)
    df = prepare.bucketize(df)
    return inputs.with_locality(spark, data_dir, df)


def prepare_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table and publish it as a new version."""
    return store.publish(prepared(spark, data_dir), shared_dir(spark, PREPARED_TABLE))


def _finding(df: DataFrame, finding: str, subject: Column, value: Column, message: Column) -> DataFrame:
    return df.select(F.lit(finding).alias("finding"), subject.cast("string").alias("subject"),
                     value.cast("double").alias("value"), message.alias("message"))


def _pct(c: Column) -> Column:
    return F.format_string("%.1f%%", c * 100)


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per finding: overall rate, predictors, lift, timing, segments, locality, AUC, tiers.

    The leads are prepared once and scored once; all findings read the written rows.
    """
    prep = materialize(prepared(spark, data_dir))
    scored = materialize(weighted_scores(spark, data_dir).select("outcome", "score"))
    pairs = scored.where("outcome IS NOT NULL").select(F.col("outcome").alias("label"), "score")
    decided = prep.where("outcome IS NOT NULL")
    parts = []
    kpi = C.kpi_summary(decided)
    parts.append(_finding(kpi, "overall_rate", F.lit(None), F.col("rate"),
                          F.format_string("%d of %d decided leads converted (%s)", F.col("won"), F.col("total"),
                                          _pct(F.col("rate")))))
    corr = materialize(stats.target_correlation(decided, TARGET_FEATURES))
    parts.append(_finding(corr.where("r > 0").orderBy(F.col("abs_r").desc(), "feature").limit(1), "top_predictor",
                          F.col("feature"), F.col("r"), F.format_string("%s rises with conversion (r = %.2f)",
                                                                         F.col("feature"), F.col("r"))))
    parts.append(_finding(corr.where("r < 0").orderBy(F.col("abs_r").desc(), "feature").limit(1), "top_risk",
                          F.col("feature"), F.col("r"), F.format_string("%s falls with conversion (r = %.2f)",
                                                                         F.col("feature"), F.col("r"))))
    lift = evaluation.median_split_lift(pairs)
    parts.append(_finding(lift, "score_lift", F.lit("score_weighted"), F.col("lift"),
                          F.format_string("Leads at or above the median score convert %.2fx as often%s", F.col("lift"),
                                          F.when(F.col("notable"), " (notable)").otherwise(""))))
    won = timing.won_with_days(prep)
    by_type = timing.time_to_conversion_by_type(won)
    mean_all = won.agg(F.avg("days_until_event")).first()[0]
    for name, order in (("fastest_type", F.col("mean_days").asc()), ("slowest_type", F.col("mean_days").desc())):
        top = by_type.orderBy(order, "clean_booking_type").limit(1)
        notable = (F.col("mean_days") < 0.7 * F.lit(mean_all)) | (F.col("mean_days") > 1.3 * F.lit(mean_all))
        parts.append(_finding(top, name, F.col("clean_booking_type"), F.col("mean_days"),
                              F.format_string("%s books %.0f days ahead on average%s", F.col("clean_booking_type"),
                                              F.col("mean_days"), F.when(notable, " (notable)").otherwise(""))))
    total = decided.count()
    for dim in ("days_until_bin", "state", "event_month"):
        ct = C.outcome_crosstab(decided, dim, 5)
        bw = C.best_worst(ct, total)
        parts.append(_finding(bw, f"{dim}_segment",
                              F.concat_ws(": ", F.col("rank"), F.col("category")), F.col("rate"),
                              F.format_string("%s %s converts at %s (lift %.2f)", F.col("rank"), F.col("category"),
                                              _pct(F.col("rate")), F.coalesce(F.col("lift"), F.lit(0.0)))))
    corp = decided.groupBy(F.when(F.col("is_corporate") == 1, "corporate").otherwise("social").alias("kind")).agg(
        F.avg(F.col("outcome").cast("double")).alias("rate"), F.count("*").alias("n"))
    parts.append(_finding(corp, "corporate_vs_social", F.col("kind"), F.col("rate"),
                          F.format_string("%s leads convert at %s (%d leads)", F.col("kind"), _pct(F.col("rate")),
                                          F.col("n"))))
    loc = C.conversion_by_locality(decided)
    parts.append(_finding(loc, "phone_locality", F.col("locality"), F.col("rate"),
                          F.format_string("%s phones convert at %s (%d leads)", F.col("locality"), _pct(F.col("rate")),
                                          F.col("total"))))
    auc = evaluation.roc_summary(pairs)
    parts.append(_finding(auc, "score_auc", F.lit("score_weighted"), F.col("auc"),
                          F.format_string("Weighted score ROC AUC %.3f (%s)", F.col("auc"), F.col("grade"))))
    scaled = scoring.min_max_scale(scored)
    tiers = scoring.tier_counts(scaled.select(scoring.tier(F.col("score")).alias("tier"))).where("tier IS NOT NULL")
    parts.append(_finding(tiers, "tier_count", F.col("tier"), F.col("leads"),
                          F.format_string("%d leads in tier %s", F.col("leads"), F.col("tier"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

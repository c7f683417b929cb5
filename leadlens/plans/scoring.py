"""Lead scoring and score evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import evaluation as E
from leadlens.operators import prepare, scoring
from leadlens.plans import inputs
from leadlens.plans.sql_base import (AS_OF, ENRICHED_CTES, LEADS_SQL, OUTCOME_SQL, PHONE10_SQL,
                                     clean_booking_type_sql, floor_days_sql)
from leadlens.sources.tables import load


def scoring_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads with outcome, durations, keyword features and phone locality."""
    df = prepare.add_keyword_features(prepare.add_durations(inputs.labelled(spark, data_dir)))
    return inputs.with_locality(spark, data_dir, df)


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_weighted(scoring_base(spark, data_dir))


def score_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic weighted score from guests, lead time, age, staff, tier, corporate flag and locality."""
    return weighted_scores(spark, data_dir).select("box_key", "score")


_SC_CTES = f"""leads AS ({LEADS_SQL}),
st AS (SELECT upper(trim(state_name)) AS k, state_code FROM us_states
       UNION SELECT upper(trim(state_code)), state_code FROM us_states),
sbase AS (SELECT l.*, {OUTCOME_SQL} AS outcome, {PHONE10_SQL} AS p,
        {floor_days_sql('inquiry_date', 'event_date')} AS du, {floor_days_sql('inquiry_date', AS_OF)} AS ds,
        CASE WHEN contains(lower(booking_type), 'corporate') OR contains(lower(booking_type), 'company')
             OR contains(lower(booking_type), 'business') THEN 1 ELSE 0 END AS corp,
        CASE WHEN contains(lower(referral_source), 'referral') THEN 3 WHEN contains(lower(referral_source), 'google') THEN 1
             WHEN contains(lower(referral_source), 'facebook') THEN 2 WHEN contains(lower(referral_source), 'instagram') THEN 2
             WHEN contains(lower(referral_source), 'yelp') THEN 1 WHEN contains(lower(referral_source), 'vendor') THEN 3
             ELSE 0 END AS rtier FROM leads l),
loc AS (SELECT sbase.*, ac.state_code AS ps, st.state_code AS ls,
          CASE WHEN length(p) = 10 THEN substr(p, 1, 3) END AS area FROM sbase
        LEFT JOIN area_codes ac ON CASE WHEN length(p) = 10 THEN substr(p, 1, 3) END = ac.area_code
        LEFT JOIN st ON upper(trim(sbase.state)) = st.k),
sc AS (SELECT *, CASE WHEN area IS NULL OR ls IS NULL THEN NULL WHEN ps IS NULL THEN 0
                      WHEN ps = ls THEN 1 ELSE 0 END AS local FROM loc),
kept AS (SELECT *, 3.5 * ln(1 + number_of_guests) AS t_guests,
           CASE WHEN du = -1 THEN NULL ELSE -2.0 / (1 + du) END AS t_until, -2.5 * ds / 30.0 AS t_since,
           1.5 * bartenders_needed AS t_staff, 4.0 * rtier AS t_tier, 2.0 * corp AS t_corp, 1.0 * local AS t_local
         FROM sc WHERE number_of_guests IS NOT NULL AND bartenders_needed IS NOT NULL AND du IS NOT NULL
           AND ds IS NOT NULL AND local IS NOT NULL),
scored AS (SELECT *, t_guests + t_until + t_since + t_staff + t_tier + t_corp + t_local AS score FROM kept)"""

SCORE_WEIGHTED_SQL = f"WITH {_SC_CTES} SELECT box_key, score FROM scored"


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score term's contribution and the three largest positive and negative terms."""
    return scoring.explain_weighted(scoring_base(spark, data_dir))


def scaled_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted scores min-max scaled to [0, 1] over the scored leads, with outcome and age."""
    return scoring.min_max_scale(weighted_scores(spark, data_dir), "score", "score")


def assign_tiers(spark: SparkSession, data_dir: str, t_hot: float = 0.7, t_warm: float = 0.5,
                 t_cool: float = 0.3) -> DataFrame:
    """Hot, Warm, Cool or Cold by greater-or-equal thresholds on the scaled score."""
    df = scaled_weighted_scores(spark, data_dir)
    return df.select("box_key", "score", scoring.tier(F.col("score"), t_hot, t_warm, t_cool).alias("tier"))


def assign_tiers_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per tier."""
    return scoring.tier_counts(assign_tiers(spark, data_dir))


_SCALED_CTES = f"""{_SC_CTES},
mm AS (SELECT min(score) AS a, max(score) AS z FROM scored WHERE score IS NOT NULL),
scaled AS (SELECT scored.*, CASE WHEN score IS NULL THEN NULL WHEN z = a THEN 0.0 ELSE (score - a) / (z - a) END AS s
           FROM scored, mm)"""
ASSIGN_TIERS_SQL = f"""WITH {_SCALED_CTES}
SELECT box_key, s AS score, CASE WHEN s IS NULL THEN NULL WHEN s >= 0.7 THEN 'Hot' WHEN s >= 0.5 THEN 'Warm'
  WHEN s >= 0.3 THEN 'Cool' ELSE 'Cold' END AS tier FROM scaled"""


def lead_queue(spark: SparkSession, data_dir: str, tier: str = "Hot", n: int = 20, order: str = "score",
               seed: int = 42) -> DataFrame:
    """The first n leads of a tier by score, by age, or in a seeded random order."""
    df = scaled_weighted_scores(spark, data_dir)
    df = df.withColumn("tier", scoring.tier(F.col("score")))
    return scoring.lead_queue(df, tier, n, order, seed)


LEAD_QUEUE_SQL = f"""WITH {_SCALED_CTES},
t AS (SELECT *, CASE WHEN s IS NULL THEN NULL WHEN s >= 0.7 THEN 'Hot' WHEN s >= 0.5 THEN 'Warm'
  WHEN s >= 0.3 THEN 'Cool' ELSE 'Cold' END AS tier FROM scaled)
SELECT CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, box_key) AS INTEGER) AS position, box_key, s AS score,
  ds AS days_since_inquiry FROM t WHERE tier = 'Hot' ORDER BY s DESC NULLS LAST, box_key LIMIT 20"""


def score_adjustable(spark: SparkSession, data_dir: str, wg: float = 1.0, wb: float = 1.0,
                     wd: float = 1.0) -> DataFrame:
    """Rule score on 0-100 with user weights, and its Hot/Warm/Cold tier."""
    df = inputs.enriched(spark, data_dir)
    s = scoring.score_adjustable(df, wg, wb, wd)
    return df.select("box_key", s.alias("adjusted_score")).withColumn(
        "tier", scoring.adjustable_tier(F.col("adjusted_score")))


def _adjustable_sql(g: str, b: str, age: str, et: str, state: str, ref: str) -> str:
    gg, bb, aa = f"coalesce(CAST({g} AS DOUBLE), 0)", f"coalesce(CAST({b} AS DOUBLE), 0)", f"coalesce(CAST({age} AS DOUBLE), 0)"
    gs = f"(CASE WHEN {gg} >= 150 THEN 20.0 WHEN {gg} >= 50 THEN 10.0 ELSE 5.0 END)"
    bs = f"(CASE WHEN {bb} >= 5000 THEN 20.0 WHEN {bb} >= 2000 THEN 10.0 ELSE 5.0 END)"
    h = (f"(CASE WHEN contains(lower({et}), 'wedding') THEN 45.0 WHEN contains(lower({et}), 'corporate') THEN 15.0 "
         f"ELSE 30.0 END)")
    s = f"greatest(0.05, ({gs} + {bs}) * pow(2.0, -greatest({aa}, 0) / {h}))"
    s = f"(CASE WHEN {state} IN ('California', 'New York', 'Texas', 'Florida') THEN {s} * 1.1 ELSE {s} END)"
    bonus = (f"(CASE WHEN {ref} IN ('Website', 'Google', 'Referral') THEN 10.0 "
             f"WHEN {ref} IN ('Social Media', 'Instagram', 'Facebook') THEN 5.0 "
             f"WHEN {ref} IS NOT NULL AND trim({ref}) <> '' THEN 2.0 ELSE 0.0 END)")
    return f"least(greatest({s} + {bonus}, 0.0), 100.0)"


SCORE_ADJUSTABLE_SQL = f"""WITH {ENRICHED_CTES},
a AS (SELECT box_key, {_adjustable_sql('number_of_guests', 'budget', 'days_since_inquiry', 'event_type', 'state',
                                      'referral_source')} AS adjusted_score FROM enriched)
SELECT box_key, adjusted_score, CASE WHEN adjusted_score >= 70 THEN 'Hot' WHEN adjusted_score >= 40 THEN 'Warm'
  ELSE 'Cold' END AS tier FROM a"""


def apply_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every lead with the given scorecard table."""
    card = [(r["feature"], r["direction"], int(r["points"]))
            for r in load(spark, data_dir, "scorecard_points").select("feature", "direction", "points").collect()]
    df = inputs.with_locality(spark, data_dir, prepare.add_keyword_features(inputs.enriched(spark, data_dir)))
    return scoring.apply_scorecard(df, card).select("box_key", "score", "pct")


def category_half_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-age half-life per booking category from won leads, plus a default."""
    df = prepare.add_clean_booking_type(prepare.add_durations(inputs.decided(spark, data_dir)))
    return scoring.category_half_lives(df)


_HL_CTES = f"""leads AS ({LEADS_SQL}),
d AS (SELECT box_key, {clean_booking_type_sql()} AS category, {OUTCOME_SQL} AS outcome,
        {floor_days_sql('inquiry_date', AS_OF)} AS age FROM leads),
w AS (SELECT category, CASE WHEN outcome = 1 THEN age END AS age FROM d WHERE outcome IS NOT NULL),
hl AS (SELECT category, CASE WHEN count(age) < 5 THEN 30.0 ELSE least(greatest(1.2 * quantile_cont(age, 0.5), 7.0), 90.0) END AS half_life,
         count(age) AS won_leads FROM w WHERE category IS NOT NULL GROUP BY 1
       UNION ALL SELECT '__default__', CASE WHEN count(age) < 5 THEN 30.0
         ELSE least(greatest(quantile_cont(age, 0.5), 7.0), 90.0) END, count(age) FROM w)"""
CATEGORY_HALF_LIVES_SQL = f"WITH {_HL_CTES} SELECT * FROM hl"


def closed_lead_half_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-life per booking category as the mean age of its closed leads, clipped to 7-90 days."""
    df = prepare.add_clean_booking_type(prepare.add_durations(inputs.decided(spark, data_dir)))
    return scoring.closed_lead_half_lives(df)


def decay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled weighted score decayed by lead age with its category's half-life, floored at 0.05."""
    hl = category_half_lives(spark, data_dir)
    df = prepare.add_clean_booking_type(scaled_weighted_scores(spark, data_dir))
    df = scoring.with_half_life(df, hl)
    return df.select("box_key", F.col("score").alias("base"), "half_life",
                     scoring.decay(F.col("score"), F.col("days_since_inquiry"), F.col("half_life")).alias("decayed"))


DECAY_SCORES_SQL = f"""WITH {_SCALED_CTES}, {_HL_CTES.replace('leads AS (' + LEADS_SQL + '),', '')},
j AS (SELECT scaled.box_key, s AS base, ds AS age,
        coalesce(hl.half_life, (SELECT half_life FROM hl WHERE category = '__default__')) AS half_life
      FROM scaled LEFT JOIN hl ON {clean_booking_type_sql('scaled.booking_type')} = hl.category
        AND hl.category <> '__default__')
SELECT box_key, base, half_life, CASE WHEN base IS NULL OR age IS NULL THEN NULL
  ELSE greatest(0.05, base * pow(2.0, -greatest(age, 0) / CASE WHEN half_life <= 0 THEN 30.0 ELSE half_life END)) END
  AS decayed FROM j"""


def learn_referral_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral sources tiered 1-3 by conversion against the quartiles of source rates."""
    return scoring.learn_referral_tiers(inputs.decided(spark, data_dir))


LEARN_REFERRAL_TIERS_SQL = f"""WITH leads AS ({LEADS_SQL}),
d AS (SELECT referral_source, {OUTCOME_SQL} AS outcome FROM leads),
s AS (SELECT referral_source, count(*) AS leads, avg(outcome) AS rate FROM d
      WHERE outcome IS NOT NULL AND referral_source IS NOT NULL GROUP BY 1 HAVING count(*) >= 3),
q AS (SELECT quantile_cont(rate, 0.25) AS q25, quantile_cont(rate, 0.75) AS q75 FROM s)
SELECT referral_source, leads, rate, CAST(CASE WHEN rate >= q75 THEN 3 WHEN rate <= q25 THEN 1 ELSE 2 END AS INTEGER) AS tier
FROM s, q"""


def strong_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """States and cities whose conversion clearly beats the overall rate."""
    return scoring.strong_regions(inputs.decided(spark, data_dir))


STRONG_REGIONS_SQL = f"""WITH leads AS ({LEADS_SQL}),
d AS (SELECT trim(state) AS state, trim(city) AS city, {OUTCOME_SQL} AS outcome FROM leads),
dd AS (SELECT * FROM d WHERE outcome IS NOT NULL),
o AS (SELECT avg(outcome) AS overall FROM dd)
SELECT 'state' AS level, state AS name, count(*) AS n, avg(outcome) AS rate FROM dd, o
  WHERE state IS NOT NULL AND state <> '' GROUP BY state, overall HAVING count(*) >= 5 AND avg(outcome) > 1.25 * overall
UNION ALL
SELECT 'city', city, count(*), avg(outcome) FROM dd, o
  WHERE city IS NOT NULL AND city <> '' GROUP BY city, overall HAVING count(*) >= 3 AND avg(outcome) > 1.3 * overall"""


def weighted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, score) pairs: decided leads with a weighted score."""
    return (weighted_scores(spark, data_dir).where("outcome IS NOT NULL AND score IS NOT NULL")
            .select(F.col("outcome").alias("label"), "score"))


def scaled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, score) pairs with the score scaled to [0, 1] over all scored leads."""
    return (scaled_weighted_scores(spark, data_dir).where("outcome IS NOT NULL AND score IS NOT NULL")
            .select(F.col("outcome").alias("label"), "score"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the weighted score, one per distinct threshold plus +infinity."""
    return E.roc_curve(weighted_pairs(spark, data_dir))


_PAIRS_CTES = f"""{_SC_CTES},
pairs AS (SELECT outcome AS label, score FROM scored WHERE outcome IS NOT NULL AND score IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM pairs),
per AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM pairs GROUP BY 1),
cum AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS tp,
          sum(neg) OVER (ORDER BY threshold DESC) AS fp FROM per)"""
ROC_CURVE_SQL = f"""WITH {_PAIRS_CTES},
pts AS (SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp FROM cum
        UNION ALL SELECT 'infinity'::DOUBLE, 0, 0)
SELECT threshold, tp, fp, tp / nullif(P, 0) AS tpr, fp / nullif(N, 0) AS fpr FROM pts, tot"""


def roc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, Youden-optimal threshold and grade of the weighted score."""
    return E.roc_summary(weighted_pairs(spark, data_dir))


ROC_SUMMARY_SQL = f"""WITH {_PAIRS_CTES},
a AS (SELECT sum(neg * ((tp - pos) + pos / 2.0)) / (max(P) * max(N)) AS auc FROM cum, tot),
j AS (SELECT threshold, tp / P - fp / N AS j FROM cum, tot UNION ALL SELECT 'infinity'::DOUBLE, 0.0),
y AS (SELECT threshold AS youden_threshold FROM j ORDER BY j DESC, threshold DESC LIMIT 1)
SELECT auc, youden_threshold, CASE WHEN auc >= 0.8 THEN 'Excellent' WHEN auc >= 0.7 THEN 'Good'
  WHEN auc >= 0.6 THEN 'Fair' WHEN auc IS NOT NULL THEN 'Poor' END AS grade, P AS positives, N AS negatives
FROM a, y, tot"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of the weighted score."""
    return E.pr_curve(weighted_pairs(spark, data_dir))[0]


def pr_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area of the precision-recall curve and the no-skill baseline."""
    return E.pr_curve(weighted_pairs(spark, data_dir))[1]


PR_CURVE_SQL = f"""WITH {_PAIRS_CTES}
SELECT threshold, tp / P AS recall, tp / (tp + fp) AS precision FROM cum, tot
UNION ALL SELECT 'infinity'::DOUBLE, 0.0, 1.0"""


def threshold_sweep(spark: SparkSession, data_dir: str, start: float = 0.01, stop: float = 0.99,
                    steps: int = 99) -> DataFrame:
    """Precision, recall and F1 over a threshold grid on the scaled score, best F1 marked."""
    return E.threshold_sweep(scaled_pairs(spark, data_dir), E.grid(start, stop, steps))


THRESHOLD_SWEEP_SQL = f"""WITH {_SCALED_CTES},
pairs AS (SELECT outcome AS label, s AS score FROM scaled WHERE outcome IS NOT NULL AND s IS NOT NULL),
g AS (SELECT round(0.01 * i, 10) AS threshold FROM range(1, 100) t(i)),
c AS (SELECT threshold, count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
        count(*) FILTER (WHERE score >= threshold AND label = 0) AS fp,
        (SELECT count(*) FILTER (WHERE label = 1) FROM pairs) AS P FROM g, pairs GROUP BY threshold),
m AS (SELECT threshold, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
        CASE WHEN P > 0 THEN tp / P ELSE 0.0 END AS recall FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m),
b AS (SELECT threshold AS bt FROM f ORDER BY f1 DESC, threshold LIMIT 1)
SELECT threshold, precision, recall, f1, threshold = bt AS best FROM f, b"""


def threshold_metrics(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """Confusion matrix and accuracy, precision, recall, F1 and specificity at one threshold."""
    return E.threshold_metrics(scaled_pairs(spark, data_dir), t)


THRESHOLD_METRICS_SQL = f"""WITH {_SCALED_CTES},
pairs AS (SELECT outcome AS label, s AS score FROM scaled WHERE outcome IS NOT NULL AND s IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
        count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn FROM pairs),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT tp, fp, tn, fn, CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0.0 END AS accuracy,
  precision, recall, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS specificity FROM r"""


def median_split_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion at or above the median weighted score against below it."""
    return E.median_split_lift(weighted_pairs(spark, data_dir))


MEDIAN_SPLIT_LIFT_SQL = f"""WITH {_PAIRS_CTES},
m AS (SELECT quantile_cont(score, 0.5) AS med FROM pairs),
r AS (SELECT med, avg(label) FILTER (WHERE score >= med) AS high_rate, avg(label) FILTER (WHERE score < med) AS low_rate
      FROM pairs, m GROUP BY med)
SELECT med AS median_score, high_rate, low_rate, CASE WHEN low_rate > 0 THEN high_rate / low_rate END AS lift,
  coalesce(high_rate / nullif(low_rate, 0) > 1.25, false) AS notable FROM r"""


def _adjustable_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    df = inputs.enriched(spark, data_dir)
    return df.withColumn("adjusted_score", scoring.score_adjustable(df))


def score_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric lead feature with the adjustable score."""
    from leadlens.operators import stats
    from leadlens.plans.quality import TARGET_FEATURES

    return stats.target_correlation(_adjustable_scored(spark, data_dir), TARGET_FEATURES, target="adjusted_score")


def score_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean adjustable score and leads per inquiry month name, in calendar order."""
    df = _adjustable_scored(spark, data_dir).where(F.col("inquiry_date").isNotNull())
    return (df.groupBy(F.month("inquiry_date").alias("month_order"),
                       F.date_format("inquiry_date", "MMMM").alias("month"))
            .agg(F.count("*").alias("leads"), F.avg("adjusted_score").alias("mean_score")))


def score_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean adjustable score, tier funnel with conversion per tier, and mean score per inquiry day."""
    df = inputs.enriched(spark, data_dir)
    s = scoring.score_adjustable(df)
    df = df.select("inquiry_date", "outcome", s.alias("adjusted_score")).withColumn(
        "tier", scoring.adjustable_tier(F.col("adjusted_score")))
    sections = F.array(
        F.struct(F.lit("overall").alias("section"), F.lit(None).cast("string").alias("bucket")),
        F.struct(F.lit("tier").alias("section"), F.col("tier").alias("bucket")),
        F.struct(F.lit("day").alias("section"), F.date_format("inquiry_date", "yyyy-MM-dd").alias("bucket")))
    x = df.select(F.explode(sections).alias("g"), "adjusted_score", "outcome").select("g.*", "adjusted_score", "outcome")
    x = x.where((F.col("section") != "day") | F.col("bucket").isNotNull())
    return (x.groupBy("section", "bucket")
            .agg(F.count("*").alias("leads"), F.avg("adjusted_score").alias("mean_score"),
                 F.avg(F.col("outcome").cast("double")).alias("rate")))


SCORE_HEALTH_SQL = f"""WITH {ENRICHED_CTES},
a AS (SELECT inquiry_date, outcome, {_adjustable_sql('number_of_guests', 'budget', 'days_since_inquiry', 'event_type',
                                                    'state', 'referral_source')} AS sc FROM enriched),
t AS (SELECT *, CASE WHEN sc >= 70 THEN 'Hot' WHEN sc >= 40 THEN 'Warm' ELSE 'Cold' END AS tier FROM a),
u AS (SELECT 'overall' AS section, CAST(NULL AS VARCHAR) AS bucket, sc, outcome FROM t
      UNION ALL SELECT 'tier', tier, sc, outcome FROM t
      UNION ALL SELECT 'day', strftime(inquiry_date, '%Y-%m-%d'), sc, outcome FROM t WHERE inquiry_date IS NOT NULL)
SELECT section, bucket, count(*) AS leads, avg(sc) AS mean_score, avg(outcome) AS rate FROM u GROUP BY 1, 2"""

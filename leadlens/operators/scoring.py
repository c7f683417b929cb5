"""Lead scores: rule scores, scorecards, tiers, explanations, learned lookups.

Every score is one column expression over the lead row.  Learned lookups
(half-lives, referral tiers, strong regions) are aggregated tables joined
back by key; the scorecard, a handful of rows, is compiled into the
expression itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights of the deterministic weighted score, per term.
WEIGHTED_TERMS = ["guests", "days_until", "days_since", "bartenders", "referral_tier", "is_corporate",
                  "phone_local"]


def weighted_terms(df: DataFrame) -> dict[str, Column]:
    g = F.col("number_of_guests").cast("double")
    return {
        "guests": F.lit(3.5) * F.log1p(g),
        "days_until": F.lit(-2.0) * F.try_divide(F.lit(1.0), F.lit(1.0) + F.col("days_until_event").cast("double")),
        "days_since": F.lit(-2.5) * F.col("days_since_inquiry").cast("double") / 30.0,
        "bartenders": F.lit(1.5) * F.col("bartenders_needed").cast("double"),
        "referral_tier": F.lit(4.0) * F.col("referral_tier").cast("double"),
        "is_corporate": F.lit(2.0) * F.col("is_corporate").cast("double"),
        "phone_local": F.lit(1.0) * F.col("phone_local").cast("int").cast("double"),
    }


WEIGHTED_INPUTS = ["number_of_guests", "bartenders_needed", "days_until_event", "days_since_inquiry",
                   "referral_tier", "is_corporate", "phone_local"]


def score_weighted(df: DataFrame) -> DataFrame:
    """Deterministic weighted score; leads missing any input are left out."""
    kept = df.dropna(subset=WEIGHTED_INPUTS)
    terms = weighted_terms(kept)
    total = None
    for t in WEIGHTED_TERMS:
        total = terms[t] if total is None else total + terms[t]
    return kept.withColumn("score", total)


def explain_weighted(df: DataFrame) -> DataFrame:
    """Per lead the contribution of each term and the three largest of each sign."""
    kept = df.dropna(subset=WEIGHTED_INPUTS)
    terms = weighted_terms(kept)
    arr = F.array(*[F.struct(F.lit(t).alias("term"), terms[t].alias("contribution")) for t in WEIGHTED_TERMS])
    pos = F.filter(arr, lambda s: s["contribution"] > 0)
    neg = F.filter(arr, lambda s: s["contribution"] < 0)
    pos_sorted = F.transform(
        F.sort_array(F.transform(pos, lambda s: F.struct((-s["contribution"]).alias("k"), s["term"].alias("term"),
                                                         s["contribution"].alias("contribution")))),
        lambda s: F.struct(s["term"].alias("term"), s["contribution"].alias("contribution")))
    neg_sorted = F.transform(
        F.sort_array(F.transform(neg, lambda s: F.struct(s["contribution"].alias("k"), s["term"].alias("term"),
                                                         s["contribution"].alias("contribution")))),
        lambda s: F.struct(s["term"].alias("term"), s["contribution"].alias("contribution")))
    total = None
    for t in WEIGHTED_TERMS:
        total = terms[t] if total is None else total + terms[t]
    return kept.select("box_key", total.alias("score"), F.slice(pos_sorted, 1, 3).alias("top_positive"),
                       F.slice(neg_sorted, 1, 3).alias("top_negative"))


def min_max_scale(df: DataFrame, column: str = "score", out: str = "score") -> DataFrame:
    """Scale to [0, 1] over the non-null values; all equal gives 0."""
    mm = df.agg(F.min(column).alias("a"), F.max(column).alias("b")).first()
    a, b = mm["a"], mm["b"]
    if a is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    if a == b:
        return df.withColumn(out, F.when(F.col(column).isNotNull(), F.lit(0.0)))
    return df.withColumn(out, (F.col(column) - F.lit(a)) / F.lit(b - a))


def tier(score: Column, hot: float = 0.7, warm: float = 0.5, cool: float | None = 0.3) -> Column:
    t = F.when(score >= hot, "Hot").when(score >= warm, "Warm")
    if cool is not None:
        t = t.when(score >= cool, "Cool")
    return F.when(score.isNotNull(), t.otherwise("Cold"))


def tier_counts(df: DataFrame, tier_col: str = "tier") -> DataFrame:
    return df.groupBy(tier_col).agg(F.count("*").alias("leads"))


def score_adjustable(df: DataFrame, wg: float = 1.0, wb: float = 1.0, wd: float = 1.0,
                     guests: str = "number_of_guests", budget: str = "budget", age: str = "days_since_inquiry",
                     event_type: str = "event_type", state: str = "state", referral: str = "referral_source") -> Column:
    """Rule score on 0-100 with user weights for guests, budget and decay."""
    g = F.coalesce(F.col(guests).cast("double"), F.lit(0.0))
    b = F.coalesce(F.col(budget).cast("double"), F.lit(0.0))
    a = F.coalesce(F.col(age).cast("double"), F.lit(0.0))
    gs = F.when(g >= 150, 20.0).when(g >= 50, 10.0).otherwise(5.0) * wg
    bs = F.when(b >= 5000, 20.0).when(b >= 2000, 10.0).otherwise(5.0) * wb
    et = F.lower(F.col(event_type))
    h = F.when(et.contains("wedding"), 45.0 * wd).when(et.contains("corporate"), 15.0 * wd).otherwise(30.0 * wd)
    decay = F.pow(F.lit(2.0), -F.try_divide(F.greatest(a, F.lit(0.0)), h))
    s = F.greatest(F.lit(0.05), (gs + bs) * decay)
    s = F.when(F.col(state).isin("California", "New York", "Texas", "Florida"), s * 1.1).otherwise(s)
    r = F.col(referral)
    bonus = (F.when(r.isin("Website", "Google", "Referral"), 10.0)
             .when(r.isin("Social Media", "Instagram", "Facebook"), 5.0)
             .when(r.isNotNull() & (F.trim(r) != ""), 2.0).otherwise(0.0))
    return F.least(F.greatest(s + bonus, F.lit(0.0)), F.lit(100.0))


def adjustable_tier(score: Column) -> Column:
    return tier(score, 70.0, 40.0, None)


# Normalizers of scorecard features: value -> capped [.., 1] number.
def scorecard_values() -> dict[str, Column]:
    weekday = F.weekday("inquiry_date") + 1
    return {
        "number_of_guests": F.col("number_of_guests") / 100.0,
        "days_until_event": F.col("days_until_event") / 365.0,
        "price_per_guest": F.col("price_per_guest") / 100.0,
        "bartenders_needed": F.col("bartenders_needed") / 10.0,
        "referral_tier": F.col("referral_tier") / 3.0,
        "total_serve_time": F.col("total_serve_time") / 10.0,
        "staff_ratio": F.col("staff_ratio") * 10.0,
        "event_month": F.month("event_date") / 12.0,
        "inquiry_weekday": weekday / 7.0,
        "is_corporate": F.col("is_corporate").cast("double"),
        "phone_local": F.col("phone_local").cast("int").cast("double"),
    }


def apply_scorecard(df: DataFrame, card: list[tuple[str, str, int]]) -> DataFrame:
    """Score with a scorecard given as (feature, direction, points) rows.

    A feature is a normalized measure, a further numeric column, or
    `column=value`, which counts 1 for leads with that value.  Missing values
    add nothing; a feature that the leads don't have is an error.
    """
    values = scorecard_values()
    total = F.lit(0.0)
    max_points = 0
    for feature, direction, points in card:
        sign = 1.0 if direction == "positive" else -1.0
        max_points += points
        if feature == "days_since_inquiry":
            age = F.col("days_since_inquiry").cast("double")
            term = F.lit(points * sign) * (F.lit(1.0) - F.pow(F.lit(2.0), -age / 30.0))
        else:
            column, _, level = feature.partition("=")
            if column not in values and column not in df.columns:
                raise ValueError(f"the leads have no scorecard feature {feature!r}")
            value = (F.col(column) == level) if level else values.get(feature, F.col(column))
            term = F.lit(points * sign) * F.least(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(1.0))
        total = total + F.coalesce(term, F.lit(0.0))
    pct = total * 100.0 / max_points if max_points else F.lit(None).cast("double")
    return df.withColumn("score", total).withColumn("pct", pct)


def category_half_lives(decided: DataFrame, category: str = "clean_booking_type", age: str = "days_since_inquiry",
                        factor: float = 1.2, lo: float = 7.0, hi: float = 90.0, min_won: int = 5,
                        fallback: float = 30.0) -> DataFrame:
    """Half-life per category from won leads' ages, clipped, plus a '__default__' row."""
    won_age = F.when(F.col("outcome") == 1, F.col(age).cast("double"))
    med, wins = F.percentile(won_age, 0.5), F.count(won_age)

    def clip(x: Column) -> Column:
        return F.when(x.isNull(), None).when(x < lo, lo).when(x > hi, hi).otherwise(x)

    per = (decided.groupBy(F.col(category).alias("category"))
           .agg(med.alias("_m"), wins.alias("won_leads"))
           .select("category", F.when(F.col("won_leads") < min_won, F.lit(fallback))
                   .otherwise(clip(F.lit(factor) * F.col("_m"))).alias("half_life"), "won_leads"))
    default = decided.agg(med.alias("_m"), wins.alias("won_leads")).select(
        F.lit("__default__").alias("category"),
        F.when(F.col("won_leads") < min_won, F.lit(fallback)).otherwise(clip(F.col("_m"))).alias("half_life"),
        "won_leads")
    return per.where(F.col("category").isNotNull()).unionByName(default)


def closed_lead_half_lives(decided: DataFrame, category: str = "clean_booking_type",
                           age: str = "days_since_inquiry", lo: float = 7.0, hi: float = 90.0) -> DataFrame:
    """Variant: mean age of closed (won or lost) leads per category, clipped; default is the mean of those."""
    per = (decided.where(F.col(age).isNotNull() & F.col(category).isNotNull())
           .groupBy(F.col(category).alias("category"))
           .agg(F.avg(F.col(age).cast("double")).alias("_m"), F.count("*").alias("won_leads"))
           .select("category", F.least(F.greatest(F.col("_m"), F.lit(lo)), F.lit(hi)).alias("half_life"),
                   "won_leads"))
    default = per.agg(F.avg("half_life").alias("half_life"), F.sum("won_leads").alias("won_leads")).select(
        F.lit("__default__").alias("category"), "half_life", "won_leads")
    return per.unionByName(default)


# Tier thresholds in use: (hot, warm, cool); None means the scale has no Cool tier.
TIER_PRESETS = {
    "probability": (0.7, 0.5, 0.3),
    "points": (12, 8, 4),
    "percent": (70, 40, None),
}


def tiers_from_threshold(t: float) -> tuple[float, float, float]:
    """Tiers tied to a tuned threshold t: t, 0.66t and 0.33t."""
    return (t, 0.66 * t, 0.33 * t)


def tiers_from_points(total_points: int, t: float) -> tuple[int, int, int]:
    """Tiers tied to a scorecard's total points and a threshold share t: t, t/2 and t/4 of the points."""
    return (int(total_points * t), int(total_points * t / 2), int(total_points * t / 4))


def decay(base: Column, age: Column, half_life: Column, floor: float = 0.05) -> Column:
    h = F.when(half_life <= 0, 30.0).otherwise(half_life)
    d = base * F.pow(F.lit(2.0), -F.greatest(age.cast("double"), F.lit(0.0)) / h)
    return F.when(base.isNull() | age.isNull(), None).otherwise(F.greatest(F.lit(floor), d))


def with_half_life(df: DataFrame, half_lives: DataFrame, category: str = "clean_booking_type") -> DataFrame:
    """Join each lead's category half-life; categories without one take the default.

    The half-life table has one row per category (a bounded vocabulary) and is
    sent to every task: leads shuffled by category would meet in a few tasks.
    The default is a single scalar.
    """
    row = half_lives.where(F.col("category") == "__default__").select("half_life").first()
    default = row["half_life"] if row else 30.0
    hl = half_lives.where(F.col("category") != "__default__").select(
        F.col("category").alias("_cat"), F.col("half_life").alias("_hl"))
    j = df.join(F.broadcast(hl), df[category] == F.col("_cat"), "left")
    return j.withColumn("half_life", F.coalesce(F.col("_hl"), F.lit(default))).drop("_cat", "_hl")


def learn_referral_tiers(decided: DataFrame, column: str = "referral_source", min_leads: int = 3) -> DataFrame:
    per = (decided.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("referral_source"))
           .agg(F.count("*").alias("leads"), F.avg(F.col("outcome").cast("double")).alias("rate"))
           .where(F.col("leads") >= min_leads))
    q = per.agg(F.percentile("rate", F.array(F.lit(0.25), F.lit(0.75))).alias("q")).first()["q"]
    if q is None:
        return per.withColumn("tier", F.lit(2))
    q25, q75 = q
    return per.withColumn("tier", F.when(F.col("rate") >= q75, 3).when(F.col("rate") <= q25, 1)
                          .otherwise(2).cast("int"))


def strong_regions(decided: DataFrame, state_min: int = 5, state_lift: float = 1.25, city_min: int = 3,
                   city_lift: float = 1.3) -> DataFrame:
    overall = decided.agg(F.avg(F.col("outcome").cast("double"))).first()[0]
    parts = []
    for level, col, n_min, lift in (("state", "state", state_min, state_lift), ("city", "city", city_min, city_lift)):
        name = F.trim(F.col(col))
        parts.append(decided.where(F.col(col).isNotNull() & (name != ""))
                     .groupBy(name.alias("name"))
                     .agg(F.count("*").alias("n"), F.avg(F.col("outcome").cast("double")).alias("rate"))
                     .where((F.col("n") >= n_min) & (F.col("rate") > F.lit(lift * (overall or 0.0))))
                     .select(F.lit(level).alias("level"), "name", "n", "rate"))
    out = parts[0].unionByName(parts[1])
    return out if overall is not None else out.limit(0)


def lead_queue(df: DataFrame, tier_name: str = "Hot", n: int = 20, order: str = "score", seed: int = 42) -> DataFrame:
    """First n leads of a tier by score, by age, or in a seeded order (a top-k, not a full sort)."""
    rows = df.where(F.col("tier") == tier_name)
    if order == "score":
        keys = [F.col("score").desc_nulls_last(), F.col("box_key").asc()]
    elif order == "age":
        keys = [F.col("days_since_inquiry").asc_nulls_last(), F.col("box_key").asc()]
    else:
        keys = [F.xxhash64(F.col("box_key"), F.lit(seed)).asc(), F.col("box_key").asc()]
    top = rows.orderBy(*keys).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("int")).select(
        "position", "box_key", "score", "days_since_inquiry")


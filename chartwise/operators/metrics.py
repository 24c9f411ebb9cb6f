"""Snapshot analytics over the artist-counter fact.

All inputs are the upserted snapshot fact (one row per date, agency, artist).
Offsets of exactly n days are equi-joins on ``date - n`` (never the nearest day);
"previous observed row" is a per-artist window, whose partition holds one row per
collection day, so it stays bounded however many artists there are.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.numeric import round_half_up, safe_ratio
from chartwise.functions.text import clean
from chartwise.operators.upsert import SNAPSHOT_KEYS, price_upsert, reject_null_keys, snapshot_typed, snapshot_upsert

ARTIST = ["agency", "artist_name"]


def latest_date_rows(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows of the newest date present; the one-row maximum is broadcast."""
    latest = df.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(latest), date_col, "left_semi")


def latest_snapshots(snapshots_raw: DataFrame) -> DataFrame:
    """The current rows of the newest day.  The day is chosen before the upsert, whose key includes the date, so only its
    rows are reduced."""
    valid, _ = reject_null_keys(snapshot_typed(snapshots_raw), SNAPSHOT_KEYS)
    return snapshot_upsert(latest_date_rows(valid))


def _value_days_ago(df: DataFrame, cols: list[str], n: int, suffix: str) -> DataFrame:
    earlier = df.select(*ARTIST, F.date_add("date", n).alias("date"),
                        *[F.col(c).alias(f"{c}{suffix}") for c in cols])
    return df.join(earlier, [*ARTIST, "date"], "left")


def artist_snapshot_lag(snapshots_raw: DataFrame) -> DataFrame:
    """Each row with the artist's previous observed subscribers and views."""
    s = snapshot_upsert(snapshots_raw)
    w = Window.partitionBy(*ARTIST).orderBy("date")
    return s.select("date", "agency", "artist_name", "youtube_subscribers", "youtube_total_views",
                    F.lag("youtube_subscribers").over(w).alias("youtube_subscribers_prev"),
                    F.lag("youtube_total_views").over(w).alias("youtube_total_views_prev"))


def artist_metrics_7d(snapshots_raw: DataFrame) -> DataFrame:
    """Each row with subscriber and view change against exactly seven days earlier."""
    s = snapshot_upsert(snapshots_raw)
    j = _value_days_ago(s, ["youtube_subscribers", "youtube_total_views"], 7, "_7")
    return j.select("date", "agency", "sub_agency", "artist_name", "youtube_subscribers", "youtube_total_views",
                    "wikipedia_pv_ja", "wikipedia_pv_en",
                    (F.col("youtube_subscribers") - F.col("youtube_subscribers_7")).alias("subscribers_delta_7d"),
                    (F.col("youtube_total_views") - F.col("youtube_total_views_7")).alias("views_delta_7d"))


def artist_counter_deltas(snapshots_raw: DataFrame, offsets=(7, 28)) -> DataFrame:
    """Subscriber and view change against exactly 7 and 28 days earlier."""
    s = snapshot_upsert(snapshots_raw).select("date", *ARTIST, "youtube_subscribers", "youtube_total_views")
    out = s
    for n in offsets:
        out = out.join(s.select(*ARTIST, F.date_add("date", n).alias("date"),
                                F.col("youtube_subscribers").alias(f"subs_{n}"),
                                F.col("youtube_total_views").alias(f"views_{n}")),
                       [*ARTIST, "date"], "left")
    subs = [(F.col("youtube_subscribers") - F.col(f"subs_{n}")).alias(f"subscribers_delta_{n}d") for n in offsets]
    views = [(F.col("youtube_total_views") - F.col(f"views_{n}")).alias(f"views_delta_{n}d") for n in offsets]
    return out.select("date", "agency", "artist_name", *subs, *views)


def artist_weekly_growth(snapshots_raw: DataFrame) -> DataFrame:
    """This week's view gain over last week's minus one; views per subscriber."""
    s = snapshot_upsert(snapshots_raw).select("date", *ARTIST, "youtube_subscribers", "youtube_total_views")
    v = s.select(*ARTIST, "date", F.col("youtube_total_views").alias("v"))
    j = (s.join(v.select(*ARTIST, F.date_add("date", 7).alias("date"), F.col("v").alias("v7")), [*ARTIST, "date"], "left")
          .join(v.select(*ARTIST, F.date_add("date", 14).alias("date"), F.col("v").alias("v14")), [*ARTIST, "date"], "left"))
    this_week = F.col("youtube_total_views") - F.col("v7")
    last_week = F.col("v7") - F.col("v14")
    return j.select("date", "agency", "artist_name", this_week.alias("views_this_week"),
                    last_week.alias("views_last_week"),
                    (safe_ratio(this_week, last_week) - F.lit(1.0)).alias("weekly_growth"),
                    safe_ratio("youtube_total_views", "youtube_subscribers").alias("views_per_subscriber"))


def agency_power_daily(snapshots_raw: DataFrame) -> DataFrame:
    """Per date and agency: rows, summed subscribers and views, page views (NULL as 0)."""
    s = snapshot_upsert(snapshots_raw)
    return s.groupBy("date", "agency").agg(
        F.count(F.lit(1)).alias("artist_count"),
        F.sum("youtube_subscribers").alias("youtube_subscribers"),
        F.sum("youtube_total_views").alias("youtube_total_views"),
        F.sum(F.coalesce("wikipedia_pv_ja", F.lit(0)) + F.coalesce("wikipedia_pv_en", F.lit(0)))
        .cast("bigint").alias("wikipedia_pv"),
    )


def agency_leaderboard(snapshots_raw: DataFrame, logos: DataFrame) -> DataFrame:
    """Latest-day agency totals ranked by subscribers, with each agency's logo."""
    s = latest_snapshots(snapshots_raw)
    agg = s.groupBy("agency").agg(
        F.count(F.lit(1)).alias("artist_count"),
        F.coalesce(F.sum("youtube_subscribers"), F.lit(0)).cast("bigint").alias("youtube_subscribers"),
        F.coalesce(F.sum("youtube_total_views"), F.lit(0)).cast("bigint").alias("youtube_total_views"))
    lg = (logos.select(clean("agency").alias("agency"), clean("logo_url").alias("logo_url"))
          .where(F.col("agency").isNotNull()).groupBy("agency").agg(F.max("logo_url").alias("logo_url")))
    j = agg.join(lg, "agency", "left")
    w = Window.orderBy(F.col("youtube_subscribers").desc(), F.col("agency"))
    return j.select(F.row_number().over(w).cast("int").alias("rank"), "agency", "artist_count",
                    "youtube_subscribers", "youtube_total_views", "logo_url")


def roster_images(roster: DataFrame) -> DataFrame:
    """Smallest non-blank trimmed roster image per trimmed artist name."""
    r = roster.select(clean("artist_name_en").alias("artist_name"), clean("image_url").alias("image_url"))
    return r.where(F.col("artist_name").isNotNull() & F.col("image_url").isNotNull()) \
            .groupBy("artist_name").agg(F.min("image_url").alias("roster_image"))


def artist_leaderboard(snapshots_raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Latest-day artists ranked by subscribers, with roster image else thumbnail."""
    s = latest_snapshots(snapshots_raw)
    j = s.join(roster_images(roster), "artist_name", "left")
    subs = F.coalesce("youtube_subscribers", F.lit(0)).cast("bigint")
    views = F.coalesce("youtube_total_views", F.lit(0)).cast("bigint")
    w = Window.orderBy(subs.desc(), F.col("agency"), F.col("artist_name"))
    return j.select(F.row_number().over(w).cast("int").alias("rank"), "agency", "sub_agency", "artist_name",
                    subs.alias("youtube_subscribers"), views.alias("youtube_total_views"),
                    F.coalesce("roster_image", "youtube_channel_thumbnail").alias("image_url"))


def running_growth(snapshots_raw: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Every observed row with what alerts compare it with: the row before, and the sum and number of all earlier growths.

    ``state`` has one row for each artist, from ``growth_state``, and stands for all earlier rows.  It takes part as a row
    without a date, so a few new days need no older ones.
    """
    none = F.lit(None).cast("bigint")
    pv = F.when(F.col("wikipedia_pv_ja").isNotNull() | F.col("wikipedia_pv_en").isNotNull(),
                F.coalesce("wikipedia_pv_ja", F.lit(0)) + F.coalesce("wikipedia_pv_en", F.lit(0)))
    s = snapshot_upsert(snapshots_raw).select("date", *ARTIST, F.col("youtube_subscribers").alias("subs"), pv.alias("pv"),
                                              none.alias("growth_sum"), none.alias("growths"))
    if state is not None:
        s = s.unionByName(state.withColumn("date", F.lit(None).cast("date")).select(*s.columns))
    w = Window.partitionBy(*ARTIST).orderBy(F.col("date").asc_nulls_first())
    before, so_far = (w.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0))
    s = s.withColumn("prev_subs", F.lag("subs").over(w)).withColumn("growth", F.col("subs") - F.col("prev_subs"))
    added, number = F.coalesce("growth_sum", "growth"), F.coalesce("growths", F.col("growth").isNotNull().cast("bigint"))
    return s.select(
        "date", *ARTIST, "subs", "prev_subs", "growth", "pv", F.last("pv", ignorenulls=True).over(before).alias("prev_pv"),
        F.sum(added).over(before).alias("past_sum"), F.sum(number).over(before).alias("past_n"),
        F.last("pv", ignorenulls=True).over(so_far).alias("last_pv"), F.sum(added).over(so_far).alias("growth_sum"),
        F.sum(number).over(so_far).alias("growths"), F.lead("date").over(w).alias("next_date"))


def growth_state(running: DataFrame, days: list[datetime.date]) -> DataFrame:
    """Where every artist stood at the end of each of ``days``, from the rows of ``running_growth``."""
    at_end = F.filter(F.split(F.lit(",".join(map(str, days))), ",").cast("array<date>"), lambda day: (
        F.coalesce(day >= F.col("date"), F.lit(True)) & F.coalesce(day < F.col("next_date"), F.lit(True))))
    return running.select(F.explode(at_end).alias("day"), *ARTIST, "subs", F.col("last_pv").alias("pv"), "growth_sum", "growths") \
                  .withColumnRenamed("day", "date")


def growth_alerts(running: DataFrame, step: int = 1_000_000) -> DataFrame:
    """Milestones, growth spikes and page-view surges among the rows of ``running_growth``."""
    crossed = F.floor(F.col("subs") / step)
    growth, pv = F.col("growth"), F.col("pv")
    milestone = F.when(crossed > F.floor(F.col("prev_subs") / step), crossed * step)
    # Twice the mean of the earlier growths, without a division.
    spike = F.when((growth > 0) & (F.col("past_sum") > 0) & (growth * F.col("past_n") >= F.lit(2) * F.col("past_sum")), growth)
    surge = F.when((F.col("prev_pv") > 0) & (pv >= F.lit(3) * F.col("prev_pv")), pv)
    alerts = F.array(*(F.struct(F.lit(name).alias("alert"), value.cast("bigint").alias("value"))
                       for name, value in (("milestone", milestone), ("growth_spike", spike), ("pageview_surge", surge))))
    out = running.where(F.col("date").isNotNull()).select("date", *ARTIST, F.inline(alerts))
    return out.where(F.col("value").isNotNull())


def threshold_alerts(snapshots_raw: DataFrame, step: int = 1_000_000) -> DataFrame:
    """Milestones, growth spikes and page-view surges per artist and day."""
    return growth_alerts(running_growth(snapshots_raw), step)


def _normalise(df: DataFrame, columns: dict[str, str], method: str) -> DataFrame:
    """Adds each column's normalised form under its new name; one aggregate finds all bounds."""
    if method not in ("minmax", "zscore"):
        raise ValueError(f"unknown normalisation {method!r}")
    low, spread = ((F.min, lambda c: F.max(c) - F.min(c)) if method == "minmax" else (F.avg, F.stddev_pop))
    bounds = df.agg(*(f(c).alias(f"_{name}_{c}") for c in columns for name, f in (("low", low), ("spread", spread))))
    scaled = {new: F.when(F.col(f"_spread_{c}") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_low_{c}")) / F.col(f"_spread_{c}"))
              for c, new in columns.items()}
    return df.join(F.broadcast(bounds), how="left").withColumns(scaled).drop(*bounds.columns)


def artist_strength_score(snapshots_raw: DataFrame, as_of: str, method: str = "minmax") -> DataFrame:
    """Half scale (log subscribers, log views), half momentum (their 7-day gains)."""
    m = artist_metrics_7d(snapshots_raw).where(F.col("date") == F.lit(as_of).cast("date"))
    m = m.select("agency", "artist_name",
                 F.log1p(F.coalesce("youtube_subscribers", F.lit(0))).alias("i1"),
                 F.log1p(F.coalesce("youtube_total_views", F.lit(0))).alias("i2"),
                 F.coalesce("subscribers_delta_7d", F.lit(0)).cast("double").alias("i3"),
                 F.coalesce("views_delta_7d", F.lit(0)).cast("double").alias("i4"))
    m = _normalise(m, {i: "n" + i for i in ("i1", "i2", "i3", "i4")}, method)
    m = (m.withColumn("scale", (F.col("ni1") + F.col("ni2")) / 2)
         .withColumn("momentum", (F.col("ni3") + F.col("ni4")) / 2)
         .withColumn("strength", round_half_up(F.lit(0.5) * F.col("scale") + F.lit(0.5) * F.col("momentum"), 6)))
    w = Window.orderBy(F.col("strength").desc(), F.col("agency"), F.col("artist_name"))
    return m.select(F.row_number().over(w).cast("int").alias("rank"), "agency", "artist_name", "scale", "momentum",
                    "strength")


def agency_strength_score(snapshots_raw: DataFrame, as_of: str, method: str = "minmax") -> DataFrame:
    """Sum of artists' strength per agency, over all artists and over the top three."""
    s = artist_strength_score(snapshots_raw, as_of, method)
    w = Window.partitionBy("agency").orderBy(F.col("strength").desc(), F.col("artist_name"))
    s = s.withColumn("_n", F.row_number().over(w))
    agg = s.groupBy("agency").agg(
        F.count(F.lit(1)).alias("artist_count"), F.sum("strength").alias("strength_total"),
        F.sum(F.when(F.col("_n") <= 3, F.col("strength"))).alias("strength_top3"))
    wr = Window.orderBy(F.col("strength_total").desc(), F.col("agency"))
    return agg.select(F.row_number().over(wr).cast("int").alias("rank"), "agency", "artist_count",
                      "strength_total", "strength_top3")


def closing_prices(prices_raw: DataFrame) -> DataFrame:
    """One close per agency and trade date: that of the latest collection."""
    w = Window.partitionBy("agency", "trade_date").orderBy(F.col("date").desc(), F.col("loaded_at").desc_nulls_last())
    return (price_upsert(prices_raw).where(F.col("trade_date").isNotNull()).withColumn("_n", F.row_number().over(w)).where("_n = 1")
            .select("agency", "trade_date", "close"))


def power_price_correlation(snapshots_raw: DataFrame, prices_raw: DataFrame) -> DataFrame:
    """Pearson r between an agency's daily summed subscribers and its close by trade date."""
    closes = closing_prices(prices_raw)
    power = agency_power_daily(snapshots_raw).select("agency", F.col("date").alias("trade_date"),
                                                     F.col("youtube_subscribers").cast("double").alias("power"))
    pairs = (closes.join(power, ["agency", "trade_date"])
             .where(F.col("power").isNotNull() & F.col("close").isNotNull()))
    stats = pairs.groupBy("agency").agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_pop("power", "close").alias("cov"),
        F.stddev_pop("power").alias("sp"), F.stddev_pop("close").alias("sc"))
    agencies = price_upsert(prices_raw).select("agency").distinct()
    j = agencies.join(stats, "agency", "left")
    corr = F.when((F.col("pairs") >= 2) & (F.col("sp") > 0) & (F.col("sc") > 0),
                  F.try_divide(F.col("cov"), F.col("sp") * F.col("sc")))
    return j.select("agency", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), corr.alias("correlation"))


def three_layer_score(snapshots_raw: DataFrame, video_snapshot: DataFrame, chart_points: DataFrame, as_of: str,
                      weights: tuple[float, float, float] = (0.4, 0.3, 0.3), days: int = 7) -> DataFrame:
    """Weighted access, engagement and affinity layers per artist on one day.

    access: mean of min-max normalised log subscribers, log total views and log page
    views (NULL as 0) of that day's snapshot; engagement: min-max normalised (likes +
    comments) / views over the artist's videos in the newest video snapshot;
    affinity: min-max normalised chart points of the artist over ``days`` days.
    """
    d = F.lit(as_of).cast("date")
    s = snapshot_upsert(snapshots_raw).where(F.col("date") == d)
    s = s.select("agency", "artist_name",
                 F.log1p(F.coalesce("youtube_subscribers", F.lit(0))).alias("a1"),
                 F.log1p(F.coalesce("youtube_total_views", F.lit(0))).alias("a2"),
                 F.log1p(F.coalesce("wikipedia_pv_ja", F.lit(0)) + F.coalesce("wikipedia_pv_en", F.lit(0))).alias("a3"))
    # A video in several lists counts once.
    counters = ("like_count", "comment_count", "view_count")
    eng = (video_snapshot.groupBy("artist_name", "video_id").agg(*(F.max(c).alias(c) for c in counters))
           .groupBy("artist_name")
           .agg(safe_ratio(F.sum("like_count") + F.sum("comment_count"), F.sum("view_count")).alias("e_raw")))
    aff = (chart_points.where(F.col("date").between(F.date_sub(d, days - 1), d) & F.col("artist_name").isNotNull())
           .groupBy("artist_name").agg(F.sum("points").cast("double").alias("f_raw")))
    j = (s.join(eng, "artist_name", "left").join(aff, "artist_name", "left")
         .withColumn("e_raw", F.coalesce("e_raw", F.lit(0.0))).withColumn("f_raw", F.coalesce("f_raw", F.lit(0.0))))
    j = _normalise(j, {c: "n_" + c for c in ("a1", "a2", "a3", "e_raw", "f_raw")}, "minmax")
    wa, we, wf = weights
    j = (j.withColumn("access", (F.col("n_a1") + F.col("n_a2") + F.col("n_a3")) / 3)
         .withColumn("engagement", F.col("n_e_raw")).withColumn("affinity", F.col("n_f_raw"))
         .withColumn("score", round_half_up(F.lit(wa) * F.col("access") + F.lit(we) * F.col("engagement")
                                            + F.lit(wf) * F.col("affinity"), 6)))
    w = Window.orderBy(F.col("score").desc(), F.col("agency"), F.col("artist_name"))
    return j.select(F.row_number().over(w).cast("int").alias("rank"), "agency", "artist_name",
                    round_half_up("access", 6).alias("access"), round_half_up("engagement", 6).alias("engagement"),
                    round_half_up("affinity", 6).alias("affinity"), "score")


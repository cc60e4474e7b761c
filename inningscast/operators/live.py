"""The live ball feed: latest version of each delivery and what follows
from it (states of play, innings and over totals, wickets, feed quality,
event-time windows).

Every message names its delivery (``event_id``) and version (``seq``);
resends are exact copies and the highest version is the truth. Reducing to
the latest version is a grouped ``max_by`` that Spark partially aggregates
on the map side, so copies and corrections collapse before the shuffle.
Running totals are window functions over one innings, which is bounded by
the laws of the game (a few hundred deliveries at most).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inningscast.functions import overs_from_balls
from inningscast.sources.tables import BALL_EVENTS_SCHEMA

EVENT_COLUMNS = [n for n, _ in BALL_EVENTS_SCHEMA]

# Deliveries that are not legal balls and are bowled again.
NOT_LEGAL = ("wides", "noballs")


def latest_versions(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id: its message with the highest seq.

    With ``columns`` only those are returned, and the scan reads no others
    but the id and the version.
    """
    latest = events.groupBy("event_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in columns or EVENT_COLUMNS]), F.col("seq")).alias("m"))
    return latest.select("m.*")


def delivery_runs() -> Column:
    """Runs off the bat plus extras on one delivery."""
    return F.coalesce(F.col("runs_bat"), F.lit(0)) + F.coalesce(F.col("extras"), F.lit(0))


def legal_ball() -> Column:
    """Whether a delivery counts as a legal ball (wides and no-balls do not; null does)."""
    return ~F.coalesce(F.col("extra_type").isin(list(NOT_LEGAL)), F.lit(False))


def wicket_flag() -> Column:
    """1 when a wicket fell on the delivery, else 0."""
    return F.coalesce(F.col("is_wicket"), F.lit(False)).cast("int")


def innings_order(partition=("mid",)) -> Window:
    """Delivery order within an innings: event time, then event id."""
    return Window.partitionBy(*partition).orderBy("event_time", "event_id")


# Columns of a delivery that its state of play carries on, as far as they are there.
IDENTITY = ("mid", "event_id", "event_time", "match_date", "venue", "bat_team", "bowl_team", "batsman", "bowler")

# Deliveries in one innings above which running totals are computed by the
# range-partitioned method instead of one window task per innings. The laws
# of the game keep real innings far below this.
MAX_WINDOW_ROWS = 1_000_000


def needs_split(events: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS) -> bool:
    """Whether some innings has more than ``max_window_rows`` messages.

    Counted on the raw feed (one scan, partially aggregated): messages bound
    deliveries from above, so the check never misses a large innings and
    does not pay for the latest-version reduction twice.
    """
    largest = events.groupBy("mid", "innings").count().agg(F.max("count")).first()[0] or 0
    return largest > max_window_rows


def innings_states(latest: DataFrame, innings: int = 1, last_n: int = 30,
                   split: bool = False) -> DataFrame:
    """States of play after each delivery, in the archive's layout.

    Running runs and wickets, and the same sums over the last ``last_n``
    deliveries (30 is five overs of legal balls). With ``split`` (see
    ``needs_split``) the totals come from ``prefix.running_sums``, so that
    no task holds a whole innings; otherwise a window per innings is used.
    """
    rows = latest.where(F.col("innings") == innings)
    if split:
        return _split_states(rows, last_n)
    w = innings_order(("mid",))
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = w.rowsBetween(-(last_n - 1), Window.currentRow)
    runs = delivery_runs()
    wk = wicket_flag()
    return (rows.select(
        *[c for c in IDENTITY if c in rows.columns],
        (F.col("over_no") + F.col("ball_no") / 10.0).alias("overs"),
        F.sum(runs).over(so_far).cast("int").alias("runs"),
        F.sum(wk).over(so_far).cast("int").alias("wickets"),
        F.sum(runs).over(recent).cast("int").alias("runs_last_5"),
        F.sum(wk).over(recent).cast("int").alias("wickets_last_5"),
        F.sum(runs).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .cast("int").alias("total")))


def _split_states(rows: DataFrame, last_n: int) -> DataFrame:
    from inningscast.operators.prefix import running_sums
    sums = running_sums(rows, ["mid"], ["event_time", "event_id"],
                        {"runs": delivery_runs(), "wk": wicket_flag()}, last_n=last_n)
    totals = rows.groupBy("mid").agg(F.sum(delivery_runs()).alias("_total"))
    return sums.join(totals, "mid").select(
        *[c for c in IDENTITY if c in rows.columns],
        (F.col("over_no") + F.col("ball_no") / 10.0).alias("overs"),
        F.col("runs_so_far").cast("int").alias("runs"), F.col("wk_so_far").cast("int").alias("wickets"),
        F.col("runs_last").cast("int").alias("runs_last_5"),
        F.col("wk_last").cast("int").alias("wickets_last_5"), F.col("_total").cast("int").alias("total"))


def innings_totals(latest: DataFrame) -> DataFrame:
    """Runs, wickets, deliveries and legal balls per (mid, innings)."""
    legal = F.count_if(legal_ball())
    return (latest.groupBy("mid", "innings").agg(
        F.sum(delivery_runs()).cast("bigint").alias("runs"),
        F.sum(wicket_flag()).cast("bigint").alias("wickets"),
        F.count(F.lit(1)).alias("deliveries"),
        legal.alias("legal_balls"))
        .withColumn("overs", overs_from_balls(F.col("legal_balls"))))


def over_summary(latest: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Runs, extras, wickets, legal balls and deliveries per over (and ``by``)."""
    return latest.groupBy(*by, "mid", "innings", "over_no").agg(
        F.sum(delivery_runs()).cast("bigint").alias("runs"),
        F.sum(F.coalesce(F.col("extras"), F.lit(0))).cast("bigint").alias("extras"),
        F.sum(wicket_flag()).cast("bigint").alias("wickets"),
        F.count_if(legal_ball()).alias("legal_balls"),
        F.count(F.lit(1)).alias("deliveries"))


def fall_of_wickets(latest: DataFrame, split: bool = False) -> DataFrame:
    """Each wicket with the team score and overs when it fell.

    Running totals come from a window per innings, or with ``split`` from
    ``prefix.running_sums``.
    """
    overs = (F.col("over_no") + F.col("ball_no") / 10.0).alias("overs")
    if split:
        from inningscast.operators.prefix import running_sums
        sums = running_sums(latest, ["mid", "innings"], ["event_time", "event_id"],
                            {"runs": delivery_runs(), "wk": wicket_flag()})
        running = sums.select("mid", "innings", "batsman", "is_wicket", overs,
                              F.col("runs_so_far").cast("bigint").alias("runs"),
                              F.col("wk_so_far").cast("int").alias("wicket_number"))
    else:
        w = innings_order(("mid", "innings")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = latest.select(
            "mid", "innings", "batsman", "is_wicket", overs,
            F.sum(delivery_runs()).over(w).cast("bigint").alias("runs"),
            F.sum(wicket_flag()).over(w).cast("int").alias("wicket_number"))
    return running.where(F.coalesce(F.col("is_wicket"), F.lit(False))).select(
        "mid", "innings", "wicket_number", "runs", "overs", "batsman")


def feed_quality(events: DataFrame, late_after_seconds: float = 600.0) -> DataFrame:
    """Resends, corrections and late messages per match.

    First collapses copies per (event_id, seq), then reduces per match.
    """
    delay = (F.unix_micros(F.col("sent_at")) - F.unix_micros(F.col("event_time"))) / 1e6
    versions = events.groupBy("mid", "event_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(delay > late_after_seconds).alias("late"),
        F.max(delay).alias("max_delay"))
    return versions.groupBy("mid").agg(
        F.sum("copies").alias("messages"),
        F.countDistinct("event_id").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        (F.sum("copies") - F.count(F.lit(1))).alias("resends"),
        F.count_if(F.col("seq") > 1).alias("corrections"),
        F.sum("late").alias("late_messages"),
        F.max("max_delay").cast("double").alias("max_delay_seconds"))


def run_rate_by_over(latest: DataFrame, innings: int = 1) -> DataFrame:
    """Average runs and wickets per over number across innings."""
    per = latest.where(F.col("innings") == innings).groupBy("over_no").agg(
        F.countDistinct("mid").alias("innings_count"),
        F.sum(delivery_runs()).cast("bigint").alias("runs"),
        F.sum(wicket_flag()).cast("bigint").alias("wickets"))
    return per.withColumns({"avg_runs": F.col("runs") / F.col("innings_count"),
                            "avg_wickets": F.col("wickets") / F.col("innings_count")})


def admitted(events: DataFrame, max_delay_minutes: int = 30) -> DataFrame:
    """Messages sent at most ``max_delay_minutes`` after their event time."""
    limit = F.col("event_time") + F.expr(f"INTERVAL {int(max_delay_minutes)} MINUTES")
    return events.where(F.col("sent_at") <= limit)


def runs_by_window(events: DataFrame, window_minutes: int = 10, max_delay_minutes: int = 30) -> DataFrame:
    """Runs, wickets and deliveries per match in event-time windows.

    Uses the admitted messages only, then the latest admitted version of
    each delivery.
    """
    latest = latest_versions(admitted(events, max_delay_minutes))
    win = F.window("event_time", f"{int(window_minutes)} minutes")
    return (latest.groupBy("mid", win.alias("w")).agg(
        F.sum(delivery_runs()).cast("bigint").alias("runs"),
        F.sum(wicket_flag()).cast("bigint").alias("wickets"),
        F.count(F.lit(1)).alias("deliveries"))
        .select("mid", F.col("w.start").alias("window_start"), "runs", "wickets", "deliveries"))


def archive_rows(latest: DataFrame, split: bool = False) -> DataFrame:
    """First-innings deliveries in the training archive's column layout."""
    states = innings_states(latest, innings=1, split=split)
    return states.select(
        "mid", F.date_format("match_date", "yyyy-MM-dd").alias("date"), "venue", "bat_team",
        "bowl_team", "batsman", "bowler", "runs", "wickets", "overs", "runs_last_5",
        "wickets_last_5", F.lit(None).cast("int").alias("striker"),
        F.lit(None).cast("int").alias("non_striker"), "total")


def player_form(deliveries: DataFrame) -> DataFrame:
    """Every player of every match with their record from matches on earlier days.

    Batting and bowling are roles of their own. A match lies on the earliest
    day of its deliveries; a match without a day has no earlier matches and
    counts for none. Deliveries are summed per match before the window, so a
    player's window holds one row per match played.
    """
    days = deliveries.groupBy("mid").agg(F.min("match_date").alias("match_date"))
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(name).alias("player"))
                      for role, name in (("bat", "batsman"), ("bowl", "bowler"))])
    ball = (~F.coalesce(F.col("extra_type") == "wides", F.lit(False))).cast("int")
    matches = (deliveries.select("mid", F.coalesce("runs_bat", F.lit(0)).alias("runs"), ball.alias("ball"),
                                 wicket_flag().alias("wicket"), F.inline(roles))
               .where("player is not null").groupBy("mid", "role", "player")
               .agg(F.sum("ball").alias("balls"), F.sum("runs").alias("runs"), F.sum("wicket").alias("wickets"))
               .join(days, "mid").withColumn("day", F.unix_date("match_date")))
    earlier = Window.partitionBy("role", "player").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)

    def before(value: Column) -> Column:
        total = F.sum(F.when(F.col("day").isNotNull(), value)).over(earlier)
        return F.coalesce(F.when(F.col("day").isNotNull(), total), F.lit(0)).cast("long")

    return matches.select(
        "mid", "role", "player", "match_date", before(F.lit(1)).alias("earlier_matches"),
        *[before(F.col(c)).alias(c) for c in ("balls", "runs", "wickets")],
    ).withColumn("run_rate", F.when(F.col("balls") > 0, 6.0 * F.col("runs") / F.col("balls")))


def forecast_impact(forecasts: DataFrame) -> DataFrame:
    """How far the forecast total moved on the deliveries of each batsman and bowler.

    ``forecasts`` needs ``mid``, ``event_id``, ``event_time``, ``batsman``,
    ``bowler`` and ``prediction``. A change is the difference from the match's
    forecast just before, and counts in full for both players. The first
    forecast of a match has none, and a missing name gets no credit.
    """
    before = F.lag("prediction").over(innings_order(("mid",)))
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(name).alias("player")) for role, name in (("bat", "batsman"), ("bowl", "bowler"))])
    # The window comes first: in one step with the roles it would see each delivery twice.
    changes = forecasts.where("prediction is not null").withColumn("change", F.col("prediction") - before).select("mid", "change", F.inline(roles))
    return (changes.where("change is not null and player is not null").groupBy("role", "player")
            .agg(F.count_distinct("mid").alias("matches"), F.count("*").alias("deliveries"), F.sum("change").alias("total_change"))
            .withColumn("change_per_delivery", F.col("total_change") / F.col("deliveries")))

"""The live feed: latest versions, streaming jobs against their batch
definitions, and restarts."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inningscast.operators import live
from inningscast.operators.merge import add_run, finished, newest_run_of_each
from inningscast.plans import live as live_jobs
from inningscast.plans.modeling import fit_linear
from inningscast.sources.tables import BALL_EVENTS_SCHEMA
from inningscast.streaming.feed import follow_feed, forecast_rows, read_feed, read_window_totals, window_totals
from tests.compare import assert_same_rows

COLS = [n for n, _ in BALL_EVENTS_SCHEMA]


def split_feed(src: str, out_dir, parts: int) -> list[str]:
    """Cut the feed into ``parts`` files in arrival order."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(str(out_dir), f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def event(eid, seq, runs, sent_min, wicket=False):
    t0 = dt.datetime(2018, 4, 1, 10, 0)
    return (eid, seq, 1, dt.date(2018, 4, 1), "Ground", 1, 0, eid, "Bay Thunder", "Forest Owls",
            "A", "B", runs, 0, None, wicket, t0 + dt.timedelta(minutes=eid), t0 + dt.timedelta(minutes=sent_min))


def test_latest_version_wins_whatever_the_order(spark):
    # Made-up messages: a resend, and a correction that arrives before the original.
    ddl = ", ".join(f"{n} {t}" for n, t in BALL_EVENTS_SCHEMA)
    rows = [event(1, 1, 4, 1), event(1, 1, 4, 2), event(2, 2, 6, 3), event(2, 1, 1, 9)]
    latest = {r.event_id: (r.seq, r.runs_bat) for r in live.latest_versions(spark.createDataFrame(rows, ddl)).collect()}
    assert latest == {1: (1, 4), 2: (2, 6)}


@pytest.fixture(scope="module")
def feed_parts(sf001, tmp_path_factory):
    out = tmp_path_factory.mktemp("feed")
    return out, split_feed(os.path.join(sf001, "ball_events.parquet"), out, 6)


def test_upsert_survives_restart_and_batching(spark, sf001, feed_parts, tmp_path):
    folder, parts = feed_parts
    source = tmp_path / "source"
    source.mkdir()
    root = str(tmp_path / "job")
    for p in parts[:3]:
        os.link(p, source / os.path.basename(p))
    follow_feed(spark, str(source), root, max_files_per_trigger=1)
    for p in parts[3:]:
        os.link(p, source / os.path.basename(p))
    # Restart from the same checkpoint and run the rest.
    paths = follow_feed(spark, str(source), root, max_files_per_trigger=2)
    got = spark.read.parquet(paths["deliveries"]).select(*COLS).toPandas()
    expected = live.latest_versions(spark.read.parquet(os.path.join(sf001, "ball_events.parquet"))).toPandas()
    assert_same_rows(got, expected[COLS])


def test_overs_and_forecasts_stream_equal_batch(spark, sf001, feed_parts, tmp_path):
    folder, parts = feed_parts
    model, _ = fit_linear(spark, sf001)
    paths = follow_feed(spark, str(folder), str(tmp_path / "job"), overs=True, model=model,
                        max_files_per_trigger=2)
    latest = live.latest_versions(spark.read.parquet(os.path.join(sf001, "ball_events.parquet")))
    overs = spark.read.parquet(paths["overs"]).select(
        "mid", "innings", "over_no", "runs", "extras", "wickets", "legal_balls", "deliveries").toPandas()
    assert_same_rows(overs, live.over_summary(latest).toPandas())
    cols = ["mid", "event_id", "overs", "runs", "wickets", "prediction", "score", "low", "high"]
    forecasts = spark.read.parquet(paths["forecasts"]).select(*cols).toPandas()
    expected = forecast_rows(live.innings_states(latest), model).select(*cols).toPandas()
    assert_same_rows(forecasts, expected, rel=1e-9, abs_tol=1e-9)


def test_window_stream_equals_batch_rule(spark, sf001, feed_parts, tmp_path):
    folder, _ = feed_parts
    changes = window_totals(spark, str(folder), str(tmp_path / "job"), max_files_per_trigger=1)
    got = read_window_totals(spark, changes).where(F.col("deliveries") > 0).toPandas()
    expected = live.runs_by_window(spark.read.parquet(os.path.join(sf001, "ball_events.parquet"))).toPandas()
    assert_same_rows(got, expected)


def test_requests_stream_equals_batch_scoring(spark, sf001, tmp_path):
    from inningscast.plans.modeling import score_match_states
    got = live_jobs.score_requests_stream(spark, sf001, root=str(tmp_path / "job")).toPandas()
    expected = score_match_states(spark, sf001).toPandas()
    assert_same_rows(got, expected, rel=1e-12, abs_tol=1e-9)
    # Running again over the same input answers nothing twice.
    again = live_jobs.score_requests_stream(spark, sf001, root=str(tmp_path / "job")).toPandas()
    assert len(again) == len(expected)


def test_archive_merge_replaces_rewritten_matches(spark, sf001, tmp_path):
    archive = str(tmp_path / "archive")
    first = live_jobs.archive_live_innings(spark, sf001, archive=archive).count()
    second = live_jobs.archive_live_innings(spark, sf001, archive=archive).count()
    assert first == second > 0


def test_match_archived_under_another_date_appears_once(spark, tmp_path):
    table = str(tmp_path / "archive")
    # Made-up rows: match 1 moves to another day and loses a delivery.
    for rows in ([(1, "2018-04-01", 5), (1, "2018-04-01", 9), (2, "2018-04-01", 3)], [(1, "2018-04-02", 7)]):
        add_run(table, spark.createDataFrame(rows, "mid long, date string, runs int"))
    # A run that stopped half-way counts for nothing.
    add_run(table, spark.createDataFrame([(2, "2018-04-03", 0)], "mid long, date string, runs int"))
    os.remove(os.path.join(max(finished(spark, table + "/_run=*")).removeprefix("file:"), "_SUCCESS"))
    assert sorted(map(tuple, newest_run_of_each(spark, table, "mid").collect())) == [(1, "2018-04-02", 7), (2, "2018-04-01", 3)]


def test_next_batch_restores_a_lost_day(spark, sf001, feed_parts, tmp_path):
    _, parts = feed_parts
    source = tmp_path / "source"
    source.mkdir()
    root = str(tmp_path / "job")
    os.link(parts[0], source / "a.parquet")
    paths = follow_feed(spark, str(source), root)
    # As after a stop between removing the old days and writing the new ones.
    os.rename(paths["deliveries"], str(tmp_path / "lost"))
    shutil.copy(parts[0], source / "b.parquet")
    follow_feed(spark, str(source), root)
    got = spark.read.parquet(paths["deliveries"]).select(*COLS).toPandas()
    assert_same_rows(got, live.latest_versions(spark.read.parquet(parts[0])).toPandas()[COLS])


def test_live_forecasts_null_for_irregular_teams(spark, sf001):
    rows = live_jobs.live_score_forecast(spark, sf001)
    states = live_jobs.live_innings_states(spark, sf001).where(F.col("overs") >= 5.0)
    assert rows.count() == states.count()
    irregular = states.where(~F.col("bat_team").isin("Amber Comets", "Bay Thunder", "Capital Strikers",
                                                     "Delta Rangers", "Eastern Lynx", "Forest Owls",
                                                     "Granite Kings", "Harbour Gulls")).select("event_id")
    nulls = rows.join(irregular, "event_id").where(F.col("prediction").isNotNull()).count()
    assert nulls == 0


def test_forecast_backtest_equals_brute_force(spark, sf001):
    forecasts = live_jobs.live_score_forecast(spark, sf001).toPandas()
    totals = live_jobs.live_innings_totals(spark, sf001).toPandas()
    finals = totals[totals.innings == 1].set_index("mid").runs
    f = forecasts.dropna(subset=["score"]).copy()
    f["final"] = f.mid.map(finals)
    f["over_no"] = f.overs.astype(float).apply(int)
    f["err"] = (f.final - f.prediction).abs()
    f["hit"] = ((f.final >= f.low) & (f.final <= f.high)).astype(float)
    expected = f.groupby("over_no").agg(forecasts=("err", "size"), mae=("err", "mean"),
                                        hit_rate=("hit", "mean")).reset_index()
    got = live_jobs.live_forecast_backtest(spark, sf001).toPandas()
    assert_same_rows(got, expected[["over_no", "forecasts", "mae", "hit_rate"]], rel=1e-9, abs_tol=1e-9)


def test_window_stream_survives_restart(spark, sf001, feed_parts, tmp_path):
    folder, parts = feed_parts
    source = tmp_path / "source"
    source.mkdir()
    root = str(tmp_path / "job")
    for p in parts[:2]:
        os.link(p, source / os.path.basename(p))
    window_totals(spark, str(source), root, max_files_per_trigger=1)
    for p in parts[2:]:
        os.link(p, source / os.path.basename(p))
    changes = window_totals(spark, str(source), root, max_files_per_trigger=3)
    got = read_window_totals(spark, changes).where(F.col("deliveries") > 0).toPandas()
    expected = live.runs_by_window(spark.read.parquet(os.path.join(sf001, "ball_events.parquet"))).toPandas()
    assert_same_rows(got, expected)


def test_overs_and_forecasts_survive_restart(spark, sf001, feed_parts, tmp_path):
    folder, parts = feed_parts
    model, _ = fit_linear(spark, sf001)
    source = tmp_path / "source"
    source.mkdir()
    root = str(tmp_path / "job")
    for p in parts[:4]:
        os.link(p, source / os.path.basename(p))
    follow_feed(spark, str(source), root, overs=True, model=model, max_files_per_trigger=2)
    for p in parts[4:]:
        os.link(p, source / os.path.basename(p))
    paths = follow_feed(spark, str(source), root, overs=True, model=model, max_files_per_trigger=1)
    latest = live.latest_versions(spark.read.parquet(os.path.join(sf001, "ball_events.parquet")))
    cols = ["mid", "innings", "over_no", "runs", "extras", "wickets", "legal_balls", "deliveries"]
    assert_same_rows(spark.read.parquet(paths["overs"]).select(*cols).toPandas(),
                     live.over_summary(latest).select(*cols).toPandas())
    fcols = ["mid", "event_id", "overs", "runs", "wickets", "prediction", "score", "low", "high"]
    assert_same_rows(spark.read.parquet(paths["forecasts"]).select(*fcols).toPandas(),
                     forecast_rows(live.innings_states(latest), model).select(*fcols).toPandas(),
                     rel=1e-9, abs_tol=1e-9)


def test_split_running_totals_equal_windows(spark, sf001):
    latest = live.latest_versions(spark.read.parquet(os.path.join(sf001, "ball_events.parquet")))
    windowed = live.innings_states(latest).toPandas()
    split = live.innings_states(latest, split=True).toPandas()
    assert_same_rows(split[windowed.columns.tolist()], windowed)
    # A made-up single key holding every first-innings delivery.
    hot = latest.withColumn("mid", F.lit(7))
    assert_same_rows(live.innings_states(hot, split=True).toPandas(),
                     live.innings_states(hot).toPandas())


def test_split_guard_counts_messages(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "ball_events.parquet"))
    assert not live.needs_split(events)
    assert live.needs_split(events, max_window_rows=10)


def test_split_fall_of_wickets_equals_window(spark, sf001):
    latest = live.latest_versions(spark.read.parquet(os.path.join(sf001, "ball_events.parquet")))
    assert_same_rows(live.fall_of_wickets(latest, split=True).toPandas(),
                     live.fall_of_wickets(latest).toPandas())


def test_window_stream_does_not_depend_on_arrival_order(spark, sf001, tmp_path):
    source = os.path.join(sf001, "ball_events.parquet")
    parts = tmp_path / "feed"
    parts.mkdir()
    paths = split_feed(source, parts, 6)
    for age, path in enumerate(reversed(paths)):  # the newest messages arrive first
        os.utime(path, (1_000_000 + age, 1_000_000 + age))
    changes = window_totals(spark, str(parts), str(tmp_path / "run"), max_files_per_trigger=1)
    expected = live.runs_by_window(spark.read.parquet(source)).toPandas()
    assert_same_rows(read_window_totals(spark, changes).toPandas(), expected)


def test_innings_totals_read_only_what_they_count(spark, sf001):
    plan = live_jobs.live_innings_totals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):]
    assert "runs_bat" in read and "venue" not in read and "batsman" not in read


def test_a_delivery_that_is_moved_counts_once(spark, sf001, tmp_path):
    """Made-up corrections move one delivery to another day, and then all of a match."""
    source = tmp_path / "source"
    source.mkdir()
    events = live.latest_versions(spark.read.parquet(os.path.join(sf001, "ball_events.parquet")))
    day, one = events.groupBy("match_date").agg(F.min("mid"), F.max("mid")).where("`min(mid)` = `max(mid)`").orderBy("match_date").first()[:2]
    match = events.where(F.col("mid") == one)
    ball = match.agg(F.min("event_id")).first()[0]

    def moved(rows, seq, days):
        later = F.expr(f"interval {days} days")
        return rows.withColumns({"seq": F.lit(seq), "match_date": F.date_add("match_date", days),
                                 "event_time": F.col("event_time") + later, "sent_at": F.col("event_time") + later})

    batches = [match.where(F.col("event_id") != ball), moved(match.where(F.col("event_id") == ball), 7, 3), match.limit(5),
               match.where(F.col("event_id") == ball), moved(match, 8, 9)]
    for i, batch in enumerate(batches):
        batch.select(*events.columns).toPandas().to_parquet(source / f"{i}.parquet", coerce_timestamps="us")
    model, _ = fit_linear(spark, sf001)
    for end in (4, 5):
        part = tmp_path / str(end)
        part.mkdir()
        for i in range(end):
            shutil.copy(source / f"{i}.parquet", part)
        seen = spark.read.schema(events.schema).parquet(str(part))
        latest = live.latest_versions(seen)
        paths = follow_feed(spark, str(part), str(tmp_path / f"feed{end}"), overs=True, model=model, max_files_per_trigger=2)
        assert_same_rows(read_feed(spark, paths["deliveries"]).select(*COLS).toPandas(), latest.toPandas()[COLS])
        overs = live.over_summary(latest)
        assert_same_rows(read_feed(spark, paths["overs"]).select(*overs.columns).toPandas(), overs.toPandas())
        states = forecast_rows(live.innings_states(latest), model).drop("match_date")
        assert_same_rows(read_feed(spark, paths["forecasts"]).select(*states.columns).toPandas(), states.toPandas())
    changes = window_totals(spark, str(source), str(tmp_path / "windows"), max_files_per_trigger=1)
    assert_same_rows(read_window_totals(spark, changes).where("deliveries > 0").toPandas(), live.runs_by_window(seen).toPandas())
    assert read_feed(spark, paths["deliveries"]).where(F.col("match_date") == day).isEmpty()

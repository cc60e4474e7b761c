"""Jobs that look after the forecast model: choose it, keep it current as
seasons arrive, and give its forecasts ranges with a known hit rate."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast import config
from inningscast.models.evaluate import compare_models, regression_metrics
from inningscast.operators.cleaning import clean_deliveries, model_rows
from inningscast.plans.inputs import cleaned, deliveries
from inningscast.session import job_dir


def select_model(spark: SparkSession, folder: str, model_path: str | None = None, kinds: tuple[str, ...] | None = None,
                 validation_year: int = config.LAST_TRAIN_YEAR) -> DataFrame:
    """Choose a regressor on a validation season, refit it and test it.

    Every kind is fitted on the seasons before ``validation_year`` and compared
    on that season. The best one is fitted again with the season included,
    tested on later ones, and saved (see ``Regressor.load``). The test seasons
    have no part in the choice.
    """
    from inningscast.models.regressors import KINDS, fit_regressor
    kinds = kinds or KINDS
    rows, year = model_rows(cleaned(spark, folder)), F.year("date")
    first, validation = rows.where(year < validation_year), rows.where(year == validation_year)
    for kind in kinds:
        validation = fit_regressor(kind, first).score(validation, f"_{kind}")
    found = {r["model"]: r for r in compare_models(validation, {k: f"_{k}" for k in kinds}).collect()}
    best = min(kinds, key=lambda k: (float("inf") if found[k]["rmse"] is None else found[k]["rmse"], k))
    chosen = fit_regressor(best, rows.where(year <= validation_year))
    chosen.save(spark, model_path or job_dir(spark, "selected_model"))
    test = regression_metrics(chosen.score(rows.where(year > validation_year))).first()
    train_rows = first.count()
    return spark.createDataFrame(
        [(k, train_rows, found[k]["rows"], found[k]["mae"], found[k]["rmse"], k == best, *((test["mae"], test["rmse"]) if k == best else (None, None)))
         for k in kinds],
        "model string, train_rows bigint, validation_rows bigint, validation_mae double, validation_rmse double, "
        "selected boolean, test_mae double, test_rmse double")


REFRESH_YEARS = (2016, 2017, 2018)


def model_refresh_eval(spark: SparkSession, folder: str, root: str | None = None, years: tuple[int, ...] = REFRESH_YEARS,
                       test_year: int = 2019) -> DataFrame:
    """How much refitting the linear model each year improves later forecasts.

    The archive and then the live first innings go into a store of sums per
    match (see ``models.refresh``), where a live match replaces an archived one.
    Every fit adds up the seasons it may use. All are tested on the live innings
    of ``test_year``, and the last one is saved under ``root``.
    """
    from inningscast.models.linear import NormalEquations, team_blocks
    from inningscast.models.refresh import add_matches, equations_by_season
    from inningscast.plans.live import archive_live_innings
    root = root or job_dir(spark, "model_refresh_eval")
    store = posixpath.join(root, "match_sums")
    live = archive_live_innings(spark, folder, posixpath.join(root, "live"))
    add_matches(store, deliveries(spark, folder))
    add_matches(store, live)
    seasons = equations_by_season(spark, store)
    scored = model_rows(clean_deliveries(live)).where(F.year("date") == test_year)
    counts = {}
    for year in years:
        total = NormalEquations(team_blocks(), config.NUMERIC_FEATURES)
        for season, equations in seasons.items():
            if season <= year:
                total += equations
        counts[year] = total.rows
        model = total.solve() if total.rows else None
        scored = scored.withColumn(f"_{year}", model.prediction() if model else F.lit(None).cast("double"))
        if model and year == max(years):
            model.save(spark, posixpath.join(root, "model"))
    train_rows = F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), F.col("trained_through"))
    return (compare_models(scored, {str(y): f"_{y}" for y in years}).withColumn("trained_through", F.col("model").cast("int"))
            .select("trained_through", train_rows.cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"), "mae", "rmse", "r2"))


def with_range(forecasts: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``over_no``, ``low`` and ``high`` to forecasts with ``overs`` and ``prediction``.

    ``offsets`` are those saved by ``calibrated_ranges``, a row for each over.
    """
    return (forecasts.withColumn("over_no", F.floor("overs").cast("int"))
            .join(offsets.select("over_no", "low_offset", "high_offset"), "over_no", "left")
            .withColumns({"low": F.col("prediction") + F.col("low_offset"), "high": F.col("prediction") + F.col("high_offset")})
            .drop("low_offset", "high_offset"))


def calibrated_ranges(spark: SparkSession, folder: str, offsets_path: str | None = None) -> DataFrame:
    """Ranges that hold four times in five, by over, and how often they held live.

    A tenth of the held-out errors of an over lies below ``low_offset`` and a
    tenth above ``high_offset``. The offsets are saved, and the share of live
    first innings whose final runs lay in the range is their ``coverage``.
    """
    from inningscast.operators.ranks import values_at_ranks
    from inningscast.plans.live import live_forecasts
    from inningscast.plans.modeling import fit_linear
    path = offsets_path or job_dir(spark, "calibrated_ranges")
    model, test = fit_linear(spark, folder)
    errors = test.select(F.floor("overs").cast("int").alias("over_no"), (F.col("total") - model.prediction()).alias("error"))
    offsets = values_at_ranks(errors, "over_no", F.col("error"), {"low_offset": (1, 10), "high_offset": (9, 10)})
    offsets.withColumnRenamed("n", "errors").coalesce(1).write.parquet(path)
    offsets = spark.read.parquet(path)
    held = (with_range(live_forecasts(spark, folder, model), offsets).where("prediction is not null").groupBy("over_no")
            .agg(F.count("*").alias("forecasts"), F.avg(F.col("final").between(F.col("low"), F.col("high")).cast("double")).alias("coverage")))
    return offsets.join(held, "over_no", "left").select(
        "over_no", "errors", "low_offset", "high_offset", F.coalesce("forecasts", F.lit(0)).cast("bigint").alias("forecasts"), "coverage")

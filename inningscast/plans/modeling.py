"""Model jobs: fit on seasons up to 2016, test on 2017 and later, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from inningscast import config
from inningscast.functions import range_high, range_low, truncate_toward_zero
from inningscast.models.evaluate import regression_metrics
from inningscast.models.linear import LinearScoreModel, fit_least_squares
from inningscast.models.regressors import scorable
from inningscast.plans.inputs import modelling_split
from inningscast.session import job_dir


def score_columns(prediction) -> list:
    """prediction, score (truncated toward zero), low and high."""
    score = truncate_toward_zero(prediction)
    return [prediction.alias("prediction"), score.alias("score"),
            range_low(score).alias("low"), range_high(score).alias("high")]


def fit_linear(spark: SparkSession, folder: str, keep=()) -> tuple[LinearScoreModel, DataFrame]:
    """The project's least-squares model and the held-out rows it is tested on."""
    train, test = modelling_split(spark, folder, keep=keep)
    return fit_least_squares(train), test


def heldout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with the linear model's prediction and score range."""
    model, test = fit_linear(spark, folder, keep=("mid",))
    return test.select("mid", "overs", "runs", "wickets", "total", "bat_team",
                       *score_columns(model.prediction()))


def heldout_score_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each held-out delivery's final total and its lopsided range.

    The default entry point: raw archive -> clean -> split -> fit -> score.
    """
    return heldout_predictions(spark, folder).drop("bat_team")


def linear_train_eval(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit on training seasons, save the model, report test errors."""
    model, test = fit_linear(spark, folder)
    model.save(spark, model_path or job_dir(spark, "linear_model"))
    scored = test.withColumn("prediction", model.prediction())
    return regression_metrics(scored).select(
        F.lit("linear").alias("model"), F.lit(model.train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"), "mae", "mse", "rmse", "r2")


def linear_coefficients(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Identifiable coefficients (one level per team block dropped), saved.

    Fails when the design is rank-deficient, because the coefficients would
    then not be unique.
    """
    from inningscast.models.linear import equations
    train, _ = modelling_split(spark, folder)
    model = equations(train).solve(require_full_rank=True)
    model.save(spark, model_path or job_dir(spark, "linear_model"))
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


# ---------------------------------------------------------------- requests

def score_states(states: DataFrame, model: LinearScoreModel) -> DataFrame:
    """state_id with prediction, score, low and high; null when unscorable."""
    pred = F.when(scorable(), model.prediction())
    return states.select("state_id", *score_columns(pred))


def score_match_states(spark: SparkSession, folder: str, report: Observation | None = None) -> DataFrame:
    """Score every requested match state with the linear model.

    States that can't be scored are counted on the way. Spark reports the count
    as ``unscorable`` of the observation ``match_states`` to its listeners and
    in its event log; after the result was computed, ``report.get`` has it too.
    """
    from inningscast.sources import read_table
    model, _ = fit_linear(spark, folder)
    states = read_table(spark, folder, "match_states")
    counted = states.observe(report or Observation("match_states"), F.count_if(~scorable()).alias("unscorable"))
    return score_states(counted, model)


def _backtest_rows(spark: SparkSession, folder: str) -> DataFrame:
    from inningscast.sources import read_table
    model, _ = fit_linear(spark, folder)
    states = read_table(spark, folder, "match_states")
    scored = states.where(scorable() & F.col("actual").isNotNull()).select(
        "state_id", "actual", *score_columns(model.prediction()))
    return scored.select(
        "state_id", "actual", "score", "low", "high",
        (F.col("actual") - F.col("score")).alias("error"),
        F.col("actual").between(F.col("low"), F.col("high")).alias("hit"))


def backtest_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each scorable request with a known total: its range and whether it held."""
    return _backtest_rows(spark, folder)


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rate of the predicted ranges and mean absolute error, one row."""
    rows = _backtest_rows(spark, folder)
    return rows.agg(
        F.count(F.lit(1)).alias("states"),
        F.count_if("hit").alias("hits"),
        F.try_divide(F.count_if("hit").cast("double"), F.count(F.lit(1)).cast("double")).alias("hit_rate"),
        F.avg(F.abs("error").cast("double")).alias("mean_abs_error"))


# ---------------------------------------------------------- error profiles

def error_by_over(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error per whole over: how forecasts improve as the innings goes on."""
    scored = heldout_predictions(spark, folder)
    return (regression_metrics(scored, by=[F.floor("overs").cast("int").alias("over_no")])
            .select("over_no", "rows", "mae", "rmse", "bias"))


def error_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error per batting team."""
    from inningscast.models.evaluate import metric_columns
    scored = heldout_predictions(spark, folder)
    return (scored.groupBy("bat_team").agg(F.countDistinct("mid").alias("matches"), *metric_columns())
            .select("bat_team", "rows", "matches", "mae", "rmse", "bias"))


def predicted_vs_actual(spark: SparkSession, folder: str, band: int = 10) -> DataFrame:
    """Predicted and actual totals in prediction bands of ``band`` runs."""
    scored = heldout_predictions(spark, folder)
    band_low = (F.floor(F.col("prediction") / band) * band).cast("int")
    return scored.groupBy(band_low.alias("band_low")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("prediction").alias("avg_prediction"),
        F.avg("total").alias("avg_total"),
        F.avg(F.col("total") - F.col("prediction")).alias("avg_error"))


ERROR_QUANTILES = (0.5, 0.9, 0.99)


def error_quantiles_approx(spark: SparkSession, folder: str, qs=ERROR_QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the absolute held-out error."""
    scored = heldout_predictions(spark, folder)
    err = F.abs(F.col("total") - F.col("prediction"))
    qs = list(qs)
    stats = scored.agg(F.count(F.lit(1)).alias("rows"),
                       F.percentile_approx(err, qs, accuracy).alias("values"))
    return stats.select("rows", F.posexplode("values").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        "rows", "value")


# -------------------------------------------------------- walk-forward fit

def season_backtest(spark: SparkSession, folder: str, first: int = 2010, last: int = 2017) -> DataFrame:
    """Refit on all earlier seasons and test on each season in turn.

    One pass computes the normal equations per season; models for every
    test season are sums of earlier seasons' moments. A second pass scores
    each test row with its season's model and aggregates the errors.
    """
    from inningscast.models.linear import equations_per_group
    from inningscast.operators.cleaning import model_rows
    from inningscast.plans.inputs import cleaned
    rows = model_rows(cleaned(spark, folder)).withColumn("season", F.year("date"))
    per_season = equations_per_group(rows, "season")
    models = {}
    for y in range(first, last + 1):
        if y not in per_season:
            continue
        earlier = [eq for s, eq in per_season.items() if s < y]
        if not earlier:
            continue
        total = type(earlier[0])(earlier[0].blocks, earlier[0].numeric)
        for eq in earlier:
            total += eq
        models[y] = total.solve()
    if not models:
        return spark.createDataFrame([], "season int, train_rows bigint, test_rows bigint, "
                                         "mae double, rmse double, r2 double")
    pred = None
    for y, m in models.items():
        cond = F.col("season") == y
        pred = F.when(cond, m.prediction()) if pred is None else pred.when(cond, m.prediction())
    train_counts = F.create_map(*[x for y, m in models.items() for x in (F.lit(y), F.lit(m.train_rows))])
    scored = rows.where(F.col("season").isin(list(models))).withColumn("prediction", pred)
    return (regression_metrics(scored, by=["season"])
            .select(F.col("season").cast("int"),
                    F.element_at(train_counts, F.col("season")).cast("bigint").alias("train_rows"),
                    F.col("rows").alias("test_rows"), "mae", "rmse", "r2"))


# ------------------------------------------------------------ venue context

def _venue_model(spark: SparkSession, train: DataFrame):
    from inningscast.models.levels import fit_with_levels
    return fit_with_levels(train, "venue", job_dir(spark, "venue_means"))


def context_model_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Does adding venue indicators to the linear model lower held-out error?"""
    from inningscast.models.evaluate import compare_models
    train, test = modelling_split(spark, folder, keep=("venue",))
    plain = fit_least_squares(train)
    with_venue = _venue_model(spark, train)
    scored = with_venue.score(test.withColumn("p_linear", plain.prediction()), "p_venue")
    n_plain = len(config.feature_names())
    sizes = F.create_map(F.lit("linear"), F.lit(n_plain),
                         F.lit("linear_venue"), F.lit(n_plain + with_venue.effects.count()))
    return (compare_models(scored, {"linear": "p_linear", "linear_venue": "p_venue"})
            .select("model", F.element_at(sizes, F.col("model")).alias("features"), "mae", "rmse", "r2"))


def venue_par_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected final total at each venue for every over and wicket count.

    Every venue is scored on the same training states, so par scores differ
    by the venues alone.
    """
    train, _ = modelling_split(spark, folder, keep=("venue",))
    model = _venue_model(spark, train)
    states = train.groupBy(F.floor("overs").cast("int").alias("over_no"), "wickets").agg(
        F.count("*").alias("states"), F.avg(model.base.prediction()).alias("par"))
    # At most a few hundred states, given by the laws of the game.
    return model.effects.crossJoin(states).select(
        "venue", "over_no", "wickets", "states", (F.col("par") + F.col("effect")).alias("par_score"))


def player_model_eval(spark: SparkSession, folder: str, penalty: float = 1.0) -> DataFrame:
    """Does knowing the batsman and the bowler lower held-out error?

    The players' model has an indicator per batsman and bowler of the training
    seasons and ``penalty`` times the sum of squared coefficients added to its
    squared error. A null or unseen player adds nothing to a forecast.
    """
    from inningscast.models.crossed import fit_crossed
    from inningscast.models.evaluate import compare_models
    players = ("batsman", "bowler")
    train, test = modelling_split(spark, folder, keep=players)
    plain = fit_least_squares(train)
    model = fit_crossed(train, players, job_dir(spark, "player_effects"), penalty)
    scored = model.score(test.withColumn("p_linear", plain.prediction()), "p_players")
    inputs = len(config.feature_names())
    sizes = F.create_map(F.lit("linear"), F.lit(inputs), F.lit("linear_players"), F.lit(inputs + model.levels))
    return (compare_models(scored, {"linear": "p_linear", "linear_players": "p_players"})
            .select("model", F.element_at(sizes, F.col("model")).alias("features"),
                    F.col("rows").alias("test_rows"), "mae", "rmse", "r2"))


# ------------------------------------------------------------- imputation

def impute_missing_rows(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Cleaned, dated rows with numeric gaps filled by training-season means.

    The fitted imputer (the fill values) is saved for scoring.
    """
    from inningscast.operators.encoding import fit_imputer, impute
    from inningscast.plans.inputs import cleaned
    rows = cleaned(spark, folder).where(F.col("date").isNotNull())
    train = rows.where(F.year("date") <= config.LAST_TRAIN_YEAR)
    imputer = fit_imputer(train)
    imputer.write().overwrite().save(model_path or job_dir(spark, "imputer"))
    return impute(rows, imputer).select(
        "date", "bat_team", "bowl_team", "runs", "wickets", "overs", "runs_last_5",
        "wickets_last_5", "total", "imputed")


def imputed_linear_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Linear model trained and tested on mean-imputed rows instead of dropping gaps."""
    filled = impute_missing_rows(spark, folder).where(F.col("total").isNotNull())
    year = F.year("date")
    train = filled.where(year <= config.LAST_TRAIN_YEAR)
    test = filled.where(year > config.LAST_TRAIN_YEAR)
    model = fit_least_squares(train)
    scored = test.withColumn("prediction", model.prediction())
    return regression_metrics(scored).select(
        F.lit("linear_imputed").alias("model"),
        F.lit(model.train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"), "mae", "rmse", "r2")


# ------------------------------------------------------------------ boosting

ADABOOST_ROUNDS = 100


def adaboost_rounds(spark: SparkSession, folder: str, max_rounds: int = ADABOOST_ROUNDS,
                    members_path: str | None = None) -> DataFrame:
    """Boost the linear model on training seasons; one row per kept round.

    Members and their weights are saved for scoring.
    """
    from inningscast.models.boosting import fit_adaboost, rounds_frame, save_members
    train, _ = modelling_split(spark, folder)
    members = fit_adaboost(train, max_rounds)
    save_members(spark, members, members_path or job_dir(spark, "adaboost_members"))
    return rounds_frame(spark, members)


def adaboost_eval(spark: SparkSession, folder: str, max_rounds: int = ADABOOST_ROUNDS,
                  members_path: str | None = None) -> DataFrame:
    """Test errors of the boosted ensemble, predicted by weighted median, and
    of the plain linear model.

    Fits the ensemble on the training seasons, or scores with the members
    that ``adaboost_rounds`` saved at ``members_path``.
    """
    from inningscast.models.boosting import ensemble_prediction, fit_adaboost, load_members
    from inningscast.models.evaluate import compare_models
    train, test = modelling_split(spark, folder)
    members = load_members(spark, members_path) if members_path else fit_adaboost(train, max_rounds)
    scored = test.withColumns({"p_linear": fit_least_squares(train).prediction(), "p_adaboost": ensemble_prediction(members)})
    rounds = F.when(F.col("model") == "adaboost", F.lit(len(members)))
    return (compare_models(scored, {"linear": "p_linear", "adaboost": "p_adaboost"})
            .select("model", rounds.alias("rounds"), "mae", "mse", "rmse", "r2"))


# --------------------------------------------------------------------- trees

def _tree_split(spark: SparkSession, folder: str):
    from inningscast.models.trees import feature_frame, training_frame
    train, test = modelling_split(spark, folder)
    return training_frame(train), feature_frame(test)


def fit_decision_tree(spark: SparkSession, folder: str, max_depth: int | None = None,
                      max_bins: int | None = None) -> DataFrame:
    """Squared-error regression tree on training seasons, with its test errors.

    ``limit_reached`` says whether the depth limit may have stopped the tree.
    """
    from inningscast.models import trees
    max_depth = max_depth or trees.TREE_DEPTH
    max_bins = max_bins or trees.TREE_BINS
    train, test = _tree_split(spark, folder)
    train = train.persist()
    try:
        model = trees.fit_tree(train, max_depth, max_bins)
        n_train = train.count()
    finally:
        train.unpersist()
    scored = model.transform(test)
    return regression_metrics(scored, label="label").select(
        F.lit("decision_tree").alias("model"), F.lit(max_depth).alias("max_depth"),
        F.lit(max_bins).alias("max_bins"), F.lit(model.depth).alias("depth"),
        F.lit(model.depth >= max_depth).alias("limit_reached"),
        F.lit(model.numNodes).alias("nodes"), F.lit(n_train).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"), "mae", "mse", "rmse", "r2")


def fit_random_forest(spark: SparkSession, folder: str, num_trees: int | None = None,
                      max_depth: int | None = None) -> DataFrame:
    """Forest of bootstrapped trees on training seasons, with its test errors."""
    from inningscast.models import trees
    num_trees = num_trees or trees.FOREST_TREES
    max_depth = max_depth or trees.FOREST_DEPTH
    train, test = _tree_split(spark, folder)
    train = train.persist()
    try:
        model = trees.fit_forest(train, num_trees, max_depth)
    finally:
        train.unpersist()
    scored = model.transform(test)
    return regression_metrics(scored, label="label").select(
        F.lit("random_forest").alias("model"), F.lit(num_trees).alias("trees"),
        F.lit(max_depth).alias("max_depth"), F.col("rows").alias("test_rows"),
        "mae", "mse", "rmse", "r2")


def forest_feature_importance(spark: SparkSession, folder: str, num_trees: int | None = None,
                              max_depth: int | None = None) -> DataFrame:
    """Share of the forest's split gain credited to each of the 21 inputs."""
    from inningscast.models import trees
    num_trees = num_trees or trees.FOREST_TREES
    max_depth = max_depth or trees.FOREST_DEPTH
    train, _ = _tree_split(spark, folder)
    train = train.persist()
    try:
        model = trees.fit_forest(train, num_trees, max_depth)
    finally:
        train.unpersist()
    imp = model.featureImportances
    rows = [(i, name, float(imp[i])) for i, name in enumerate(config.feature_names())]
    ranked = sorted(rows, key=lambda r: (-r[2], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(ranked)}
    return spark.createDataFrame([(i, n, v, rank[i]) for i, n, v in rows],
                                 "position int, feature string, importance double, rank int")


TREE_GRID = [(d, b) for d in (4, 8, 12, 16) for b in (32, 128)]


def tree_hyperparameter_search(spark: SparkSession, folder: str, grid=None) -> DataFrame:
    """Held-out error of a tree for each (depth, bins) setting; rank 1 is chosen."""
    from inningscast.models import trees
    from inningscast.models.evaluate import compare_models
    grid = grid or TREE_GRID
    train, test = _tree_split(spark, folder)
    train = train.persist()
    try:
        fitted = trees.fit_grid(train, grid)
    finally:
        train.unpersist()
    scored = test
    names = {}
    for depth, bins, model in fitted:
        col = f"p_{depth}_{bins}"
        names[f"{depth}:{bins}"] = col
        scored = model.setPredictionCol(col).transform(scored)
    stats = compare_models(scored, names, label="label")
    from pyspark.sql import Window
    rank = F.row_number().over(Window.orderBy("rmse", "max_depth", "max_bins"))
    return (stats.select(F.split("model", ":")[0].cast("int").alias("max_depth"),
                         F.split("model", ":")[1].cast("int").alias("max_bins"),
                         "mae", "rmse", "r2")
            .withColumn("rank", rank))


def model_leaderboard(spark: SparkSession, folder: str, max_rounds: int | None = None) -> DataFrame:
    """The four regressors on the same held-out rows, ranked by RMSE.

    The fits run one after another: under Spark's default FIFO scheduler a
    concurrent forest would hold every core and stall the many small jobs
    of boosting.
    """
    from inningscast.models import trees
    from inningscast.models.boosting import ensemble_prediction, fit_adaboost
    from inningscast.models.evaluate import compare_models
    from pyspark.sql import Window
    train, test = modelling_split(spark, folder)
    linear = fit_least_squares(train)
    members = fit_adaboost(train, max_rounds or ADABOOST_ROUNDS)
    tree_train = trees.training_frame(train).persist()
    try:
        tree = trees.fit_tree(tree_train)
        forest = trees.fit_forest(tree_train)
    finally:
        tree_train.unpersist()
    scored = trees.feature_frame(test, keep=()).withColumn("total", F.col("label"))
    scored = tree.setPredictionCol("p_tree").transform(scored)
    scored = forest.setPredictionCol("p_forest").transform(scored)
    scored = scored.withColumns({"p_linear": linear.prediction(),
                                 "p_adaboost": ensemble_prediction(members)})
    stats = compare_models(scored, {"linear": "p_linear", "decision_tree": "p_tree",
                                    "random_forest": "p_forest", "adaboost": "p_adaboost"})
    return (stats.select("model", "mae", "mse", "rmse", "r2")
            .withColumn("rank", F.row_number().over(Window.orderBy("rmse", "model"))))


def score_validated_states(spark: SparkSession, folder: str) -> DataFrame:
    """Score only the requests that pass every check of match_states_validate.

    Requests that fail any check (unknown or equal teams, impossible overs,
    wickets or runs) get no row here; match_states_validate lists why.
    """
    from inningscast.operators.requests import valid_states
    from inningscast.sources import read_table
    model, _ = fit_linear(spark, folder)
    states = valid_states(read_table(spark, folder, "match_states"))
    return states.select("state_id", *score_columns(model.prediction()))

"""Next-close forecasting: labelled rows, chronological split, scaling,
per-symbol boosted-tree fits, cross-validation, tuning and scoring.

Models are per symbol.  Spark sums the training rows up in cells of equal bins
(see ``boosting``); every fit, of a symbol, fold and trial, works on these sums
alone.  A fitted model is a table of tree nodes plus a scaler table, so saving
and loading are ordinary Spark writes and reads, and rows are scored where they
stand.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.boosting import Cells, Ensemble, fit_cells, scaled_model, squared_error, sum_cells

# Forecaster inputs, in model order.
FEATURES = ["bb_upper", "min_price", "max_price", "ema_50", "open_price"]
# Columns z-scored in the model-ready table.
ML_SCALED = ["close_price", "sma_50", "ema_50", "bb_upper", "bb_middle", "bb_lower", "rsi", "macd",
             "macd_signal", "volatility_7h", "volatility_30h"]
# Forecaster settings: trees, learning rate, depth, row subsample, seed.
DEFAULT_PARAMS = {"n_trees": 178, "learning_rate": 0.045, "max_depth": 3, "subsample": 0.85, "seed": 42}


# ------------------------------------------------------------------ preparation

def ml_ready(indicators: DataFrame, columns=ML_SCALED) -> tuple[DataFrame, DataFrame]:
    """Complete rows with ``columns`` z-scored per symbol (population std, scale 1 when 0).

    Returns the ready rows and the scaler table ``(symbol, column, mean, scale)``.
    """
    complete = indicators.na.drop()
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}")]
    stats = complete.groupBy("symbol").agg(*aggs)
    for c in columns:
        stats = stats.withColumn(f"_s_{c}", F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}")))
    joined = complete.join(stats, "symbol")
    ready = joined.select(*[((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(c) if c in columns
                            else F.col(c) for c in indicators.columns])
    scaler = stats.select("symbol", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_m_{c}").alias("mean"), F.col(f"_s_{c}").alias("scale"))
        for c in columns])).alias("_c")).select("symbol", "_c.column", "_c.mean", "_c.scale")
    return ready, scaler


def training_rows(indicators: DataFrame, test_size: float = 0.2, horizon: int = 1) -> DataFrame:
    """Labelled rows: complete indicator rows, target = close of the next complete row,
    split chronologically with the last ``ceil(test_size * n)`` rows of each symbol as test.

    Complete rows are numbered per symbol without a per-symbol sort, the
    target is an equi-join on (symbol, row + horizon), and the split uses a
    per-symbol count, so a long history spreads over many tasks.
    """
    from marketlake.operators.indicators import with_row_numbers
    from marketlake.session import materialize
    complete = indicators.na.drop().select("symbol", "bar_ts", "close_price", *FEATURES)
    numbered = materialize(with_row_numbers(complete, "bar_ts"), "complete-rows")
    ahead = numbered.select("symbol", (F.col("_rn") - horizon).alias("_rn"), F.col("close_price").alias("target"))
    labelled = numbered.join(ahead, ["symbol", "_rn"])
    counts = labelled.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    # exact decimal product: 0.2 as a double would make ceil(15 * 0.2) = 4
    n_test = F.ceil(F.col("_n") * F.lit(str(test_size)).cast("decimal(12,6)"))
    return (labelled.join(counts, "symbol")
            .withColumn("split", F.when(F.col("_rn") > F.col("_n") - n_test, "test").otherwise("train"))
            .select("symbol", "bar_ts", "close_price", *FEATURES, "target", "split"))


def regression_metrics(pred: DataFrame, keys: list[str], y: str = "target", p: str = "prediction") -> DataFrame:
    """n, RMSE, MAE, MAPE (rows with y != 0) and R squared per group."""
    err = F.col(y) - F.col(p)
    g = (pred.groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("n"),
              F.sqrt(F.avg(err * err)).alias("rmse"),
              F.avg(F.abs(err)).alias("mae"),
              (F.avg(F.when(F.col(y) != 0, F.abs(err / F.col(y)))) * 100).alias("mape"),
              F.sum(err * err).alias("_sse"),
              (F.var_pop(y) * F.count(F.lit(1))).alias("_sst")))
    return (g.withColumn("r2", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")))
            .drop("_sse", "_sst"))


def baseline_metrics(rows: DataFrame) -> DataFrame:
    """Naive last-close forecast scored per symbol and split."""
    pred = rows.withColumn("prediction", F.col("close_price"))
    return regression_metrics(pred, ["symbol", "split"]).select("symbol", "split", "n", "rmse", "mae", "mape", "r2")


# ------------------------------------------------------------------ fitting inside groups

MODEL_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("part", T.StringType()),
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("value", T.DoubleType()), T.StructField("gain", T.DoubleType()),
])


def model_rows(symbol: str, mean: np.ndarray, scale: np.ndarray, model: Ensemble) -> pd.DataFrame:
    """A fitted model as rows: scaler rows (part='scaler', node = feature index,
    threshold = mean, value = scale), one 'init' row, a 'slope' row per feature
    and the tree nodes."""
    rows = [(symbol, "scaler", -1, i, i, float(mean[i]), -1, -1, float(scale[i]), 0.0) for i in range(len(mean))]
    rows.append((symbol, "init", -1, 0, -1, 0.0, -1, -1, float(model.init), 0.0))
    rows += [(symbol, "slope", -1, i, i, 0.0, -1, -1, float(slope), 0.0) for i, slope in enumerate(model.slopes)]
    rows += [(symbol, "tree", int(t), int(nd), int(f), float(th), int(le), int(ri), float(v), float(g))
             for t, nd, f, th, le, ri, v, g in model.nodes]
    return pd.DataFrame(rows, columns=[f.name for f in MODEL_SCHEMA.fields])


def load_model(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, Ensemble]:
    sc = rows[rows["part"] == "scaler"].sort_values("node")
    init = float(rows.loc[rows["part"] == "init", "value"].iloc[0])
    slopes = rows[rows["part"] == "slope"].sort_values("node")["value"].to_numpy(dtype="float64")
    trees = rows[rows["part"] == "tree"]
    nodes = list(trees[["tree", "node", "feature", "threshold", "left", "right", "value", "gain"]]
                 .itertuples(index=False, name=None))
    mean, scale = sc["threshold"].to_numpy(dtype="float64"), sc["value"].to_numpy(dtype="float64")
    return mean, scale, Ensemble(init, nodes, slopes=slopes)


def _fit_group(params: dict, min_rows: int):
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        if cells["_n"].sum() < min_rows:
            return pd.DataFrame(columns=[f.name for f in MODEL_SCHEMA.fields])
        return model_rows(cells["symbol"].iloc[0], *scaled_model(Cells(cells), np.ones(len(cells), bool), params))
    return run


def train_models(rows: DataFrame, params: dict | None = None, min_rows: int = 20) -> DataFrame:
    """Fit one model per symbol on its training split; returns the model table."""
    params = {**DEFAULT_PARAMS, **(params or {})}
    cells = sum_cells(rows.filter(F.col("split") == "train"), FEATURES, "target", ["symbol"], "bar_ts")
    return cells.groupBy("symbol").applyInPandas(_fit_group(params, min_rows), MODEL_SCHEMA)


# Models of up to so many rows (about 100 MB) are handed to all tasks.
COPIED_NODES = 1_000_000


def _score(data: pd.DataFrame, keep: list[str], model: tuple | None) -> pd.DataFrame:
    out = data[keep].copy()
    out["prediction"] = np.nan
    if model is not None and len(data):
        mean, scale, ensemble = model
        X = data[FEATURES].to_numpy(dtype="float64")
        ok = ~np.isnan(X).any(axis=1)
        if ok.any():
            out.loc[ok, "prediction"] = ensemble.predict((X[ok] - mean) / scale)
    return out


def predict(data: DataFrame, models: DataFrame, keep: list[str], copied_nodes: int = COPIED_NODES) -> DataFrame:
    """Score rows with their symbol's model (NULL without a model or with a NULL feature).

    Models are handed to the tasks that hold the rows, so a busy symbol is
    scored by many of them. Only if the models have more than ``copied_nodes``
    rows do rows and models meet in a cogrouped map keyed by symbol. ``models``
    is read more than once and should be a stored table.
    """
    fields = T.StructType([data.schema[c] for c in keep] + [T.StructField("prediction", T.DoubleType())])
    rows = data.select(*dict.fromkeys(keep + ["symbol"] + FEATURES))
    if models.count() <= copied_nodes:
        handed = {symbol: load_model(part) for symbol, part in models.toPandas().groupby("symbol")}
        shared = data.sparkSession.sparkContext.broadcast(handed)

        def score(batches):
            for batch in batches:
                for symbol, part in batch.groupby("symbol", dropna=False):
                    yield _score(part, keep, shared.value.get(symbol))

        scored = rows.mapInPandas(score, fields)
    else:
        scored = rows.groupBy("symbol").cogroup(models.groupBy("symbol")).applyInPandas(
            lambda part, model: _score(part, keep, load_model(model) if len(model) else None), fields)
    return scored.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction")))


def forecaster_scores(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Train and test scores of each symbol's model beside the last-close baseline."""
    scored = predict(rows, models, ["symbol", "bar_ts", "split", "close_price", "target"])
    trained = models.select("symbol").distinct()
    scored = scored.join(trained, "symbol")
    m = regression_metrics(scored, ["symbol", "split"])
    base = regression_metrics(scored.withColumn("prediction", F.col("close_price")), ["symbol", "split"])
    tr = m.filter(F.col("split") == "train").select("symbol", F.col("n").alias("n_train"),
                                                    F.col("rmse").alias("train_rmse"))
    te = m.filter(F.col("split") == "test").select("symbol", F.col("n").alias("n_test"),
                                                   F.col("rmse").alias("test_rmse"), F.col("mae").alias("test_mae"),
                                                   F.col("mape").alias("test_mape"), F.col("r2").alias("test_r2"))
    bl = base.filter(F.col("split") == "test").select("symbol", F.col("rmse").alias("baseline_test_rmse"))
    return (tr.join(te, "symbol", "left").join(bl, "symbol", "left")
            .select("symbol", "n_train", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
                    "train_rmse", "test_rmse", "test_mae", "test_mape", "test_r2", "baseline_test_rmse"))


def feature_importance(models: DataFrame) -> DataFrame:
    """Impurity (squared-error reduction) importance per feature, normalised to 1, ranked."""
    feats = F.array(*[F.lit(f) for f in FEATURES])
    gains = (models.filter((F.col("part") == "tree") & (F.col("feature") >= 0))
             .groupBy("symbol", "feature").agg(F.sum("gain").alias("_g")))
    grid = (models.select("symbol").distinct()
            .select("symbol", F.posexplode(feats).alias("feature", "name")))
    g = grid.join(gains, ["symbol", "feature"], "left").withColumn("_g", F.coalesce("_g", F.lit(0.0)))
    total = F.sum("_g").over(Window.partitionBy("symbol"))
    g = g.withColumn("importance", F.when(total > 0, F.col("_g") / total).otherwise(F.lit(1.0 / len(FEATURES))))
    rank = Window.partitionBy("symbol").orderBy(F.col("importance").desc(), F.col("feature"))
    return g.select("symbol", F.col("name").alias("feature"), "importance",
                    F.row_number().over(rank).cast("int").alias("rank"))


# ------------------------------------------------------------------ validation

CV_SCHEMA = "symbol string, trial int, fold int, train_rows bigint, valid_rows bigint, rmse double"


def with_segments(rows: DataFrame, n_splits: int) -> DataFrame:
    """Cut each symbol's rows, in time order, into the stretches that expanding folds are made of (``segment``).

    With ``size = n // (n_splits + 1)`` the last ``n_splits`` stretches have
    ``size`` rows and the first has the rest. Fold i fits on stretches 0 to i
    and validates on the next. Symbols with too few rows are left out.
    """
    from marketlake.operators.indicators import with_row_numbers
    size = F.floor(F.col("_all") / (n_splits + 1))
    counts = rows.groupBy("symbol").agg(F.count("*").alias("_all"))
    behind_first = F.col("_rn") - 1 - (F.col("_all") - n_splits * size)
    return with_row_numbers(rows, "bar_ts").join(counts, "symbol").where(size > 0).withColumn(
        "segment", F.greatest(F.floor(behind_first / size) + 1, F.lit(0)).cast("int")).drop("_all", "_rn")


def _validate_group(trials: dict[int, dict]):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        symbol, trial, fold = frame[["symbol", "trial", "fold"]].iloc[0]
        cells, ahead = Cells(frame), (frame["segment"] > fold).to_numpy()
        init, slopes, _, added = fit_cells(cells, ~ahead, **trials[trial])
        error = squared_error(cells.n, *cells.left_over(slopes), init + added)[ahead].sum()
        fitted, validated = int(cells.n[~ahead].sum()), int(cells.n[ahead].sum())
        return pd.DataFrame([(symbol, trial, fold, fitted, validated, float(np.sqrt(error / validated)))],
                            columns=["symbol", "trial", "fold", "train_rows", "valid_rows", "rmse"])
    return run


def cross_validate(rows: DataFrame, n_splits: int = 10, trials: dict[int, dict] | None = None) -> DataFrame:
    """Expanding-window CV on each symbol's training split; every symbol, trial and fold is a fit of its own."""
    from marketlake.session import materialize
    trials = trials or {0: dict(DEFAULT_PARAMS)}
    train = materialize(with_segments(rows.filter(F.col("split") == "train"), n_splits), "fold-rows")
    # Only models that are kept need the ends of the bins, which are longer than the sums.
    cells = materialize(sum_cells(train, FEATURES, "target", ["symbol", "segment"], "bar_ts").drop("_edges"), "fold-cells")
    fits = F.explode(F.array(*(F.struct(F.lit(trial).alias("trial"), F.lit(fold).alias("fold"))
                               for trial in trials for fold in range(n_splits))))
    return cells.withColumn("_fit", fits).where("segment <= _fit.fold + 1").select("*", "_fit.trial", "_fit.fold").drop(
        "_fit").groupBy("symbol", "trial", "fold").applyInPandas(_validate_group(trials), CV_SCHEMA)


def draw_trials(n_trials: int = 10, seed: int = 42) -> dict[int, dict]:
    """Seeded search space: trees 100-300, log-uniform rate 0.01-0.1, depth 3-5, subsample 0.7-0.9."""
    rng = np.random.default_rng(seed)
    out = {}
    for t in range(n_trials):
        out[t] = {"n_trees": int(rng.integers(100, 301)),
                  "learning_rate": float(math.exp(rng.uniform(math.log(0.01), math.log(0.1)))),
                  "max_depth": int(rng.integers(3, 6)),
                  "subsample": float(rng.uniform(0.7, 0.9)),
                  "seed": seed}
    return out


def tune(rows: DataFrame, n_trials: int = 10, n_splits: int = 5, seed: int = 42) -> DataFrame:
    """Score every trial by mean expanding-fold RMSE; flag the best per symbol."""
    trials = draw_trials(n_trials, seed)
    cv = cross_validate(rows, n_splits, trials)
    agg = cv.groupBy("symbol", "trial").agg(F.avg("rmse").alias("cv_rmse"))
    settings = rows.sparkSession.createDataFrame(
        [(t, p["n_trees"], p["learning_rate"], p["max_depth"], p["subsample"]) for t, p in trials.items()],
        "trial int, n_trees int, learning_rate double, max_depth int, subsample double")
    best = Window.partitionBy("symbol").orderBy(F.col("cv_rmse").asc_nulls_last(), F.col("trial"))
    return (agg.join(settings, "trial")
            .withColumn("best", F.row_number().over(best) == 1)
            .select("symbol", "trial", "n_trees", "learning_rate", "max_depth", "subsample", "cv_rmse", "best"))

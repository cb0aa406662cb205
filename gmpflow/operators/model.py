"""Listing-gain model: features, label, training set, forest, guardrails and routing.

Upcoming issues without institutional bids get a rule price (issue + GMP + keyword
bonus); the rest get a regression forest's gain, floored at issue + GMP when the
forest predicts a loss despite a positive GMP. Training uses MLlib, so the forest is
fitted across executors; only the fitted model reaches the driver.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gmpflow.functions.numeric import zero_if_missing
from gmpflow.sources.tables import path_exists

FEATURES = [
    "gmp", "ipo_size_cr", "sub_qib", "sub_nii", "sub_retail",
    "nifty_trend_30d", "current_vix", "gmp_momentum", "sector_bonus",
]
AUDIT_FEATURES = ["issue_price", "gmp", "ipo_size_cr", "sub_qib", "sub_nii", "sub_retail", "nifty_trend_30d", "current_vix"]
NUMERIC = ["issue_price", "listing_price", *FEATURES]
MIN_TRAINING_ROWS = 5
RULE_METHOD = "GMP_Sector_Logic"
MODEL_METHOD = "AI_Model"
SECTOR_BONUS_RUPEES = 10.0
#: Training rows that each leaf of a tree must hold. Of 1, 5, 10 and 20, cross-validation favours 10 and 20, and 10 with few rows.
LEAF_ROWS = 10


def forest(label: str = "gain", seed: int = 42, num_trees: int = 100, max_depth: int = 12, leaf_rows: int = LEAF_ROWS) -> RandomForestRegressor:
    """100 regression trees, every feature considered at every split."""
    return RandomForestRegressor(
        featuresCol="features", labelCol=label, predictionCol="prediction", numTrees=num_trees,
        featureSubsetStrategy="all", seed=seed, maxDepth=max_depth, maxBins=64, minInstancesPerNode=leaf_rows,
        subsamplingRate=1.0, bootstrap=True,
    )


def coerce_features(master: DataFrame, columns=NUMERIC) -> DataFrame:
    """Model features and prices as doubles with null, NaN and junk read as 0; absent columns 0."""
    present = set(master.columns)
    return master.withColumns(
        {c: zero_if_missing(F.col(c)) if c in present else F.lit(0.0) for c in columns}
    )


def gain_of(price: Column, issue: Column) -> Column:
    """(price - issue) / issue * 100, null when issue is 0."""
    return F.try_divide(price - issue, issue) * 100


def label_listing_gain(master: DataFrame) -> DataFrame:
    m = coerce_features(master)
    return m.select("seq", gain_of(F.col("listing_price"), F.col("issue_price")).alias("gain"))


def training_set(master: DataFrame) -> DataFrame:
    """Listed rows with the first failed rule (issue_price, sub_qib, listing_price) or ``kept``.

    Without a status column, Listed means a listing price above 0.
    """
    m = coerce_features(master)
    listed = (F.col("status") == "Listed") if "status" in master.columns else (F.col("listing_price") > 0)
    reason = (
        F.when(F.col("issue_price") <= 0, F.lit("issue_price"))
        .when(F.col("sub_qib") <= 0, F.lit("sub_qib"))
        .when(F.col("listing_price") <= 0, F.lit("listing_price"))
        .otherwise(F.lit("kept"))
    )
    gain = F.when(reason == "kept", gain_of(F.col("listing_price"), F.col("issue_price")))
    return m.filter(listed).withColumn("reason", reason).withColumn("gain", gain)


def kept_training_rows(master: DataFrame) -> DataFrame:
    return training_set(master).filter(F.col("reason") == "kept")


def feature_drift(master: DataFrame, parts: int = 100) -> DataFrame:
    """Per model feature, how far the issues to be forecast are from those that the model learned from.

    ``distance`` is the greatest difference between the two shares of rows at or below any value, and ``outside``
    the share of issues to forecast beyond all training values. Both are null if either side has no rows.

    Values are counted first. Their running counts are taken in ``parts`` ranges of about as many values each, on top of the
    counts of the ranges below, so no task holds all values of a feature.
    """
    value = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES)))
    side = lambda rows, trained: rows.select(value.alias("v")).select("v.*", F.lit(trained).alias("trained"), F.lit(1 - trained).alias("scored"))
    scored = coerce_features(master).where((F.col("status") == "Upcoming") & (F.col("sub_qib") != 0))
    both = side(kept_training_rows(master), 1).unionByName(side(scored, 0))
    counts = both.groupBy("feature", "value").agg(F.sum("trained").alias("trained"), F.sum("scored").alias("scored"))
    trained_value = F.when(F.col("trained") > 0, F.col("value"))
    features = counts.groupBy("feature").agg(
        F.percentile_approx("value", [i / parts for i in range(1, parts)]).alias("cuts"), F.sum("trained").alias("all_trained"),
        F.sum("scored").alias("all_scored"), F.min(trained_value).alias("least"), F.max(trained_value).alias("greatest"),
    )
    placed = counts.join(F.broadcast(features), "feature")  # one row for each feature
    placed = placed.withColumn("part", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")
    below = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("feature", "part").agg(F.sum("trained").alias("t"), F.sum("scored").alias("s"))
    totals = totals.select("feature", "part", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in "ts"))
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda column: F.try_divide(F.col(f"{column[0]}_below") + F.sum(column).over(so_far), F.col(f"all_{column}"))
    gaps = placed.join(totals, ["feature", "part"]).withColumn("gap", F.abs(share("trained") - share("scored")))
    beyond = F.when((F.col("value") < F.col("least")) | (F.col("value") > F.col("greatest")), F.col("scored")).otherwise(0)
    found = gaps.groupBy("feature").agg(F.max("gap").alias("distance"), F.try_divide(F.sum(beyond), F.max("all_scored")).alias("outside"))
    names = master.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    return names.join(found, "feature", "left").select("feature", "distance", F.when(F.col("distance").isNotNull(), F.col("outside")).alias("outside"))


def rule_price(issue: Column, gmp: Column, bonus: Column) -> tuple[Column, Column]:
    price = issue + gmp + SECTOR_BONUS_RUPEES * bonus
    gain = F.when(issue > 0, (price - issue) / issue * 100).otherwise(F.lit(0.0))
    return price, gain


def early_stage_estimate(master: DataFrame) -> DataFrame:
    m = coerce_features(master).filter((F.col("status") == "Upcoming") & (F.col("sub_qib") == 0))
    price, gain = rule_price(F.col("issue_price"), F.col("gmp"), F.col("sector_bonus"))
    return m.select("seq", "name", price.alias("price"), gain.alias("gain"), F.lit(RULE_METHOD).alias("method"))


def guarded_price(issue: Column, gmp: Column, g: Column) -> tuple[Column, Column, Column]:
    """Price from a model gain, floored at issue + GMP when the model predicts a loss."""
    raw = issue * (1 + g / 100)
    floor = (raw < issue) & (gmp > 0)
    floor_price = issue + gmp
    no_issue = ~(issue > 0)
    price = F.when(no_issue, F.lit(0.0)).when(floor, floor_price).otherwise(raw)
    gain = F.when(no_issue, g).when(floor, (floor_price - issue) / issue * 100).otherwise(g)
    floored = F.when(no_issue, F.lit(False)).otherwise(floor)
    return price, gain, floored


def guarded_model_price(scored: DataFrame, gain_col: str = "model_gain") -> DataFrame:
    """Guarded price for every Upcoming row with QIB not 0, from a supplied model gain column."""
    m = coerce_features(scored).filter((F.col("status") == "Upcoming") & (F.col("sub_qib") != 0))
    price, gain, floored = guarded_price(F.col("issue_price"), F.col("gmp"), F.col(gain_col))
    return m.select("seq", "name", price.alias("price"), gain.alias("gain"), floored.alias("floored"),
                    F.lit(MODEL_METHOD).alias("method"))


def route_predictions(scored: DataFrame, as_of, gain_col: str = "model_gain") -> DataFrame:
    """Prediction table for every Upcoming row: QIB 0 takes the rule, anything else the guarded model."""
    from gmpflow.sources.payloads import ts_lit

    m = coerce_features(scored).filter(F.col("status") == "Upcoming")
    r_price, r_gain = rule_price(F.col("issue_price"), F.col("gmp"), F.col("sector_bonus"))
    g_price, g_gain, _ = guarded_price(F.col("issue_price"), F.col("gmp"), F.col(gain_col))
    rule = F.col("sub_qib") == 0
    return m.select(
        "seq", "name", "issue_price",
        F.when(rule, r_gain).otherwise(g_gain).alias("predicted_gain_percent"),
        F.when(rule, r_price).otherwise(g_price).alias("predicted_final_price"),
        F.col("gmp").alias("current_gmp"),
        "sub_qib",
        F.when(rule, F.lit(RULE_METHOD)).otherwise(F.lit(MODEL_METHOD)).alias("method"),
        ts_lit(as_of).alias("prediction_date"),
    )


def fit_forest(train: DataFrame, features=FEATURES, label: str = "gain", partition_rows: int = 100_000, **kw) -> PipelineModel:
    """Fit the forest on a partitioning and row order that only the rows decide, so a seed gives one model."""
    count = train.count()
    partitions = max(8, -(-count // partition_rows))
    ordered = train.select("seq", *features, label).repartitionByRange(partitions, "seq").sortWithinPartitions("seq")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, forest(label=label, leaf_rows=max(1, min(LEAF_ROWS, count // 8)), **kw)]).fit(ordered)


def importances(model: PipelineModel, features=FEATURES) -> DataFrame:
    spark = _spark()
    imp = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")


def _spark():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def train_gain_model(master: DataFrame, model_path: str | None = None):
    """Fit the forest on the kept training rows; ``None`` with fewer than 5 rows.

    When ``model_path`` is given, the model is saved there with its feature list.
    """
    train = kept_training_rows(master).cache()
    if train.count() < MIN_TRAINING_ROWS:
        train.unpersist()
        return None
    model = fit_forest(train)
    train.unpersist()
    if model_path:
        save_model(model, model_path)
    return model


def save_model(model: PipelineModel, path: str, features=FEATURES) -> None:
    model.write().overwrite().save(f"{path}/model")
    _spark().createDataFrame([(json.dumps(list(features)),)], "features string").write.mode("overwrite").json(
        f"{path}/features"
    )


def load_model(path: str) -> PipelineModel | None:
    return PipelineModel.load(f"{path}/model") if path_exists(_spark(), f"{path}/model") else None


def train_or_reuse_model(master: DataFrame, model_path: str, previous_path: str | None = None):
    """A freshly fitted and saved model; under 5 rows the previous saved model; else ``None``.

    Returns ``(model, origin)`` with origin ``fitted``, ``reused`` or ``none``.
    """
    model = train_gain_model(master, model_path)
    if model is not None:
        return model, "fitted"
    if previous_path:
        prev = load_model(previous_path)
        if prev is not None:
            return prev, "reused"
    return None, "none"


def require_features(df: DataFrame, features=FEATURES) -> None:
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"cannot score: missing feature columns {missing}")


def score(df: DataFrame, model: PipelineModel, features=FEATURES, out: str = "model_gain") -> DataFrame:
    """Model gain for every row; fails naming any absent feature, never scores 0 instead."""
    require_features(df, features)
    m = coerce_features(df, features)
    scored = model.transform(m.withColumnRenamed("features", "__features_in") if "features" in m.columns else m)
    return scored.withColumnRenamed("prediction", out).drop("features")


def score_upcoming(master: DataFrame, model: PipelineModel) -> DataFrame:
    upcoming = master.filter(F.col("status") == "Upcoming")
    return score(upcoming, model).select("seq", "name", F.col("model_gain").alias("gain"))


def recent_error_report(master: DataFrame, model: PipelineModel, k: int = 5) -> DataFrame:
    """In-sample error on the ``k`` kept training rows stored last (greatest seq); MAPE on price."""
    kept = kept_training_rows(master)
    last = kept.orderBy(F.col("seq").desc()).limit(k)
    s = score(last, model)
    pred_price = F.col("issue_price") * (1 + F.col("model_gain") / 100)
    rows = s.select(
        "seq", "name", "issue_price", F.col("listing_price").alias("actual_price"),
        F.col("model_gain").alias("predicted_gain"), pred_price.alias("predicted_price"),
    ).withColumn("abs_error", F.abs(F.col("actual_price") - F.col("predicted_price")))
    mape = rows.agg(F.avg(F.col("abs_error") / F.col("actual_price") * 100).alias("mape"))
    from gmpflow.sources.payloads import attach_scalar

    return attach_scalar(rows, mape)


def holdout_split(master: DataFrame, share: float = 0.2):
    """Kept training rows split by seq: the last ``share`` (rounded up) held out."""
    kept = kept_training_rows(master).cache()
    n = kept.count()
    n_hold = int(math.ceil(n * share))
    if n - n_hold < 1 or n_hold < 1:
        return kept, kept.limit(0)
    # The seq of the first held-out row: counts of seq ranges tell in which range it lies, and only that one is sorted.
    ranges = kept.groupBy(F.floor(F.col("seq") / 65536).alias("range")).count()
    above = F.sum("count").over(Window.orderBy(F.desc("range"))) - F.col("count")
    place = ranges.withColumn("above", above).where(F.col("above") < n_hold).orderBy("range").first()
    own = kept.where(F.floor(F.col("seq") / 65536) == place["range"]).select("seq")
    cut_seq = own.orderBy(F.desc("seq")).limit(n_hold - place["above"]).agg(F.min("seq")).first()[0]
    return kept.filter(F.col("seq") < cut_seq), kept.filter(F.col("seq") >= cut_seq)


def holdout_error_report(master: DataFrame) -> DataFrame:
    """Out-of-sample error: train on the first 80% of kept rows (by seq), score the last 20%."""
    train, hold = holdout_split(master)
    model = fit_forest(train)
    s = score(hold, model)
    pred = F.col("issue_price") * (1 + F.col("model_gain") / 100)
    return s.select(
        "seq", "name", F.col("listing_price").alias("actual_price"), pred.alias("predicted_price")
    ).withColumn("ape", F.abs(F.col("actual_price") - F.col("predicted_price")) / F.col("actual_price") * 100)


def rank_feature_importance(master: DataFrame, watch=("nifty_trend_30d", "current_vix")) -> DataFrame:
    """Audit forest on every row with listing and issue price above 0; features ranked by importance."""
    m = coerce_features(master, list(dict.fromkeys(AUDIT_FEATURES + ["listing_price"])))
    rows = m.filter((F.col("listing_price") > 0) & (F.col("issue_price") > 0)).withColumn(
        "gain", gain_of(F.col("listing_price"), F.col("issue_price"))
    )
    model = fit_forest(rows, AUDIT_FEATURES)
    imp = importances(model, AUDIT_FEATURES)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"),
                      (F.col("importance") > 0).alias("used"))

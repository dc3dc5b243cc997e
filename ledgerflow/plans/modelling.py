"""The next-quarter rise model suite over the quarterly master table.

Every model shares one set-up: master table, feature panel, standardized vectors, labels
from the next quarter and a chronological cutoff. Each returns one row per scored row:
(symbol, qidx, model, p_up, prediction), the prediction being the amount implied by p_up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators import classifiers, features, neighbors, suite, trees, warehouse
from ledgerflow.sources import tables

MODELS = {
    "logistic_regression": classifiers.logistic_regression,
    "forest_classifier": classifiers.forest_classifier,
    "extra_trees": trees.extra_trees,
    "gradient_boosting": classifiers.gradient_boosting,
    "newton_boosting": trees.newton_boosting,
    "leafwise_boosting": lambda f: trees.newton_boosting(f, leaves=8),
    "rbf_svm": classifiers.rbf_svm,
    "nearest_neighbors": neighbors.exact_knn,
    "gaussian_naive_bayes": classifiers.gaussian_naive_bayes,
    "mlp_classifier": classifiers.mlp_classifier,
}


def model_frame(spark: SparkSession, data_dir: str, target: str = "revenue",
                cutoff: float | None = None) -> DataFrame:
    """Features, labels and split flags for ``target`` (revenue, netIncome or eps)."""
    master = warehouse.master_table(tables.messages(spark, data_dir)).cache()
    panel = features.quarterly_feature_panel(master)
    vectors = features.model_vectors(panel, cutoff)
    frame, _ = suite.rise_frame(master, vectors, target, cutoff)
    return frame.cache()


def run_model(frame: DataFrame, name: str) -> DataFrame:
    scores = MODELS[name](frame)
    if scores is None:
        return suite.empty_output(frame)
    return suite.as_model_output(scores, frame, name)


def _query(name: str):
    def query(spark: SparkSession, data_dir: str, target: str = "revenue", cutoff: float | None = None) -> DataFrame:
        return run_model(model_frame(spark, data_dir, target, cutoff), name)
    query.__name__ = name
    query.__doc__ = f"Next-quarter rise scores and implied amounts from the {name.replace('_', ' ')} model."
    return query


logistic_regression = _query("logistic_regression")
forest_classifier = _query("forest_classifier")
extra_trees = _query("extra_trees")
gradient_boosting = _query("gradient_boosting")
newton_boosting = _query("newton_boosting")
leafwise_boosting = _query("leafwise_boosting")
rbf_svm = _query("rbf_svm")


def nearest_neighbors(spark: SparkSession, data_dir: str, target: str = "revenue", cutoff: float | None = None, k: int = 5) -> DataFrame:
    """Next-quarter rise scores and implied amounts from the vote of the ``k`` nearest training rows."""
    frame = model_frame(spark, data_dir, target, cutoff)
    scores = neighbors.exact_knn(frame, k)
    return suite.empty_output(frame) if scores is None else suite.as_model_output(scores, frame, "nearest_neighbors")


gaussian_naive_bayes = _query("gaussian_naive_bayes")
mlp_classifier = _query("mlp_classifier")


def approx_nearest_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rise vote of approximately nearest training rows found through an inverted-file index."""
    frame = model_frame(spark, data_dir)
    res = neighbors.approx_knn(frame, k)
    if res is None:
        return spark.createDataFrame([], "symbol string, qidx int, model string, p_up double, n_neighbors int")
    return res.select("symbol", "qidx", F.lit("approx_nearest_neighbors").alias("model"), "p_up", "n_neighbors")


def forecast_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue amount and direction confidence from the naive Bayes rise probability."""
    frame = model_frame(spark, data_dir)
    scores = classifiers.gaussian_naive_bayes(frame)
    if scores is None:
        return spark.createDataFrame([], "symbol string, qidx int, p_up double, amount double, confidence double")
    return suite.forecast_confidence(scores, frame)


def model_outputs(frame: DataFrame, names=None) -> DataFrame:
    """All models' scored rows stacked into one DataFrame."""
    outs = [run_model(frame, n) for n in (names or MODELS)]
    res = outs[0]
    for o in outs[1:]:
        res = res.unionByName(o)
    return res


def select_models(outputs: DataFrame, frame: DataFrame) -> DataFrame:
    """Per symbol, the model with the lowest revenue RMSE over scored rows with a known next
    quarter (ties: smallest model name), with per-model accuracy computed alongside."""
    known = frame.where(F.col("up").isNotNull()).select("symbol", "qidx", "up", "next")
    j = outputs.join(known, ["symbol", "qidx"])
    per = j.groupBy("symbol", "model").agg(
        F.avg(((F.col("p_up") >= 0.5).cast("int") == F.col("up")).cast("double")).alias("accuracy"),
        F.sqrt(F.avg((F.col("prediction") - F.col("next")) ** 2)).alias("rmse"))
    w = Window.partitionBy("symbol").orderBy(F.col("rmse").asc_nulls_last(), "model")
    ranked = per.withColumn("_r", F.row_number().over(w)).withColumn(
        "n_models", F.count("rmse").over(Window.partitionBy("symbol")))
    return ranked.where("_r = 1").select("symbol", F.col("model").alias("ml_model_used"),
                                          F.col("rmse").alias("best_rmse"), F.col("n_models").cast("int"))


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best revenue model per symbol by holdout RMSE."""
    frame = model_frame(spark, data_dir)
    return select_models(model_outputs(frame).cache(), frame)

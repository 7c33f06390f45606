"""Click-model jobs: fit on training auctions, score held-out auctions.

Rows are the cleaned auctions with ``label = click >= 1``.  The held-out
side is the 30% of auctions lowest by a seeded hash of ``auction_id``
(exact count), so results do not depend on partitioning.  The design
matrix is written once to the shared folder before iterative fits.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.ml import boosting
from bidlens.ml import design as D
from bidlens.ml import linalg as L
from bidlens.ml import models as M
from bidlens.ml.perceptrons import grid_search_perceptrons
from bidlens.ml.transforms import normalize_array
from bidlens.ml.tuning import grid_search_logistic, recursive_elimination
from bidlens.operators.sampling import holdout_lowest, stratified_folds
from bidlens.plans.etl import auctions
from bidlens.session import checkpoint_table, new_output_path

HOLDOUT = 0.3
SEED = 11


def _stored_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """The auctions table, cleaned once for all passes over it."""
    return checkpoint_table(auctions(spark, folder), spark, "model-auctions")


def prepared(spark: SparkSession, folder: str, seed: int = SEED):
    """(design, table with auction_id, label, x array, features vector, held_out)."""
    a = D.labelled(_stored_auctions(spark, folder))
    a = holdout_lowest(a, HOLDOUT, seed)
    design = D.fit_design(a)
    table = a.select("auction_id", "label", "held_out", D.feature_array(design).alias("x"))
    table = checkpoint_table(table, spark, "design")
    return design, table.transform(_to_vector)


def _to_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("x"))


def _scored(df: DataFrame, score: str = "score", threshold: float = 0.5, strict: bool = False) -> DataFrame:
    pred = (F.col(score) > threshold) if strict else (F.col(score) >= threshold)
    return df.select("auction_id", F.col("label").cast("int").alias("label"), F.col(score).alias("score"),
                     pred.cast("int").alias("prediction"))


def fit_logistic_click_model(spark: SparkSession, folder: str) -> DataFrame:
    _, t = prepared(spark, folder)
    model = M.fit_logistic(t.filter(~F.col("held_out")))
    return _scored(M.positive_probability(model, t.filter(F.col("held_out"))))


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    design, t = prepared(spark, folder)
    model = M.fit_logistic(t.filter(~F.col("held_out")))
    rows = list(zip(design.names, [float(c) for c in model.coefficients.toArray()]))
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def score_auctions(spark: SparkSession, folder: str, threshold: float = 0.5,
                   model_path: str | None = None) -> DataFrame:
    """Fit, save and reload the logistic click model, then score every auction."""
    _, t = prepared(spark, folder)
    model = M.fit_logistic(t.filter(~F.col("held_out")))
    path = model_path or new_output_path(spark, "logistic-model")
    model.write().save(path)
    loaded = LogisticRegressionModel.load(path)
    return _scored(M.positive_probability(loaded, t), threshold=threshold)


def fit_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    _, t = prepared(spark, folder)
    model = M.fit_linear_svm(t.filter(~F.col("held_out")))
    return _scored(M.positive_margin(model, t.filter(F.col("held_out"))), threshold=0.0, strict=True)


def fit_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    _, t = prepared(spark, folder)
    model = M.fit_tree(t.filter(~F.col("held_out")))
    return _scored(M.positive_probability(model, t.filter(F.col("held_out"))))


def fit_adaboost(spark: SparkSession, folder: str, rounds: int = 100) -> DataFrame:
    design, t = prepared(spark, folder)
    model = boosting.fit_adaboost(t.filter(~F.col("held_out")), design.size, rounds)
    return _scored(model.score(t.filter(F.col("held_out"))), strict=True)


def fit_gaussian_nb(spark: SparkSession, folder: str) -> DataFrame:
    design, t = prepared(spark, folder)
    return M.gaussian_nb_stats(t.filter(~F.col("held_out")), list(design.names)).orderBy("label", "feature")


def recursive_feature_elimination(spark: SparkSession, folder: str) -> DataFrame:
    design, t = prepared(spark, folder)
    ranks = recursive_elimination(t.filter(~F.col("held_out")).select("label", "x"), list(design.names))
    return spark.createDataFrame(ranks, "feature string, ranking int")


def tune_logistic_grid(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Grid search with five stratified folds; the best candidate is refitted and saved."""
    design, t = prepared(spark, folder)
    train = stratified_folds(t.filter(~F.col("held_out")).select("auction_id", "label", "x"), 5, SEED)
    train = checkpoint_table(train, spark, "cv-folds").transform(_to_vector)
    rows = grid_search_logistic(train, design.size)
    best = next(r for r in rows if r["best"])
    model = M.fit_logistic(train, best["C"], best["penalty"], best["max_iter"])
    model.write().save(output or new_output_path(spark, "logistic-best"))
    return spark.createDataFrame([(r["penalty"], r["C"], r["max_iter"], r["mean_accuracy"], r["best"])
                                  for r in rows],
                                 "penalty string, C double, max_iter int, mean_accuracy double, best boolean")


def tune_mlp_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Mean accuracy over five folds of 4,950 perceptrons with one hidden layer, and the best of them."""
    design, t = prepared(spark, folder)
    train = stratified_folds(t.filter(~F.col("held_out")).select("auction_id", "label", "x"), 5, SEED)
    rows = grid_search_perceptrons(train, design.size)
    return spark.createDataFrame([(*r.values(),) for r in rows],
                                 "max_iter int, alpha double, hidden_units int, random_state int, mean_accuracy double, best boolean")


# Matrix factorisation ------------------------------------------------------------------


def _design_rows(spark: SparkSession, folder: str):
    a = _stored_auctions(spark, folder)
    design = D.fit_design(a)
    rows = a.select("auction_id", D.feature_array(design).alias("x"))
    return design, checkpoint_table(rows, spark, "design-rows")


def svd_factors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Leading singular values and right singular vectors of the uncentred design."""
    design, rows = _design_rows(spark, folder)
    s, v = L.svd_from_gram(L.gram_matrix(rows, "x", design.size), k)
    out = [(c + 1, name, float(s[c]), float(v[j, c]))
           for c in range(v.shape[1]) for j, name in enumerate(design.names)]
    return spark.createDataFrame(out, "component int, feature string, singular_value double, v double")


def _normalised_projection(spark: SparkSession, folder: str, k: int):
    a = _stored_auctions(spark, folder)
    design = D.fit_design(a)
    xn = checkpoint_table(a.select("auction_id", normalize_array(D.feature_array(design)).alias("x")), spark, "design-normalised")
    s, v = L.svd_from_gram(L.gram_matrix(xn, "x", design.size), min(k, design.size))
    return design, xn, v


def svd_projection(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Each auction's L2-normalised row projected on the normalised matrix's leading V."""
    _, xn, v = _normalised_projection(spark, folder, k)
    return L.project(xn, "auction_id", "x", v)


def explained_variance(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Share of total input variance carried by each projected component."""
    design, xn, v = _normalised_projection(spark, folder, k)
    proj = L.project(xn, "auction_id", "x", v)
    total = sum(L.column_variances(xn, "x", design.size))
    comp = L.column_variances(proj, "projection", v.shape[1])
    rows, cum = [], 0.0
    for i, var in enumerate(comp):
        ratio = var / total if total > 0 else 0.0
        cum += ratio
        rows.append((i + 1, ratio, cum))
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, cumulative_ratio double")


# Rebalancing -----------------------------------------------------------------------------


def _points(spark: SparkSession, folder: str) -> DataFrame:
    from bidlens.ml.transforms import dense_point
    a = auctions(spark, folder)
    pts = a.select("auction_id", F.when(F.col("click") >= 1, 1).otherwise(0).alias("label"),
                   dense_point().alias("features"))
    return checkpoint_table(pts, spark, "points")


def smote_oversample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    from bidlens.ml.resample import smote
    return smote(_points(spark, folder), 5, seed).drop("_syn_key")


def smote_tomek_resample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    from bidlens.ml.resample import remove_tomek_links, smote
    over = checkpoint_table(smote(_points(spark, folder), 5, seed), spark, "smote")
    return remove_tomek_links(over).drop("_syn_key")


def fit_mlp_classifier(spark: SparkSession, folder: str, hidden=(15, 30, 18)) -> DataFrame:
    """tanh perceptron with hidden layers 15, 30, 18 scored on held-out auctions."""
    from bidlens.ml.mlp import fit_mlp
    design, t = prepared(spark, folder)
    train = t.filter(~F.col("held_out")).select("x", "label")
    model = fit_mlp(train, design.size, hidden)
    held = t.filter(F.col("held_out"))
    scores = model.score(held, "auction_id")
    return _scored(held.select("auction_id", "label").join(scores, "auction_id"))

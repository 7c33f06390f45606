"""Multi-step studies and the dashboard view, built from the library's jobs.

Their outputs are long report tables (one metric per row), since each
combines several results of different shapes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.ml import design as D
from bidlens.ml import linalg as L
from bidlens.ml import models as M
from bidlens.ml.recipes import fit_recipe, select_features, text_and_numbers
from bidlens.ml.transforms import index_strings, normalize_array, quantile_buckets, split_creative_size
from bidlens.ml.trees import grow_tree
from bidlens.ml.tuning import recursive_elimination
from bidlens.operators import enrich, metrics
from bidlens.operators import reports as R
from bidlens.operators.sampling import sample_errors, split_train_test
from bidlens.plans.etl import auctions, report_rows
from bidlens.session import checkpoint_table, new_output_path
from bidlens.sources.sinks import read_libsvm, write_libsvm
from bidlens.sources.tables import TableSet

_LONG = "panel string, key1 string, key2 string, key3 string, metric string, value double"


def _long(df: DataFrame, panel: str, keys: list[str], metrics_: list[str]) -> DataFrame:
    ks = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
    parts = [df.select(F.lit(panel).alias("panel"), ks[0].alias("key1"), ks[1].alias("key2"),
                       ks[2].alias("key3"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
             for m in metrics_]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_country_view(spark: SparkSession, folder: str, country: str = "All") -> DataFrame:
    """Every dashboard panel for one country (or all), from one stored report table."""
    rep = checkpoint_table(report_rows(spark, folder), spark, "dashboard-report")
    countries = TableSet(spark, folder).countries
    panels = [
        _long(R.total_clicks(rep), "total_clicks", [], ["total_clicks"]),
        _long(R.click_share_by_country_hour(rep, country), "click_share_by_country_hour",
              ["Country_name", "country_code", "Timestamp_hour"], ["clicks", "wins", "click_share_pct"]),
        _long(R.wins_by_country(rep, country), "wins_by_country", ["country_code"], ["wins"]),
        _long(R.os_mix_by_click(rep, country), "os_mix_by_click", ["click", "os"], ["rows", "share"]),
        _long(R.device_mix_by_click(rep, country), "device_mix_by_click", ["click", "device_type_name"],
              ["rows", "share"]),
        _long(R.ctr_by_weekday(rep), "ctr_by_weekday", ["day"], ["clicks", "wins", "ctr_pct"]),
        _long(R.ctr_by_country_weekday(rep, country), "ctr_by_country_weekday",
              ["Country_name", "country_code", "day"], ["clicks", "wins", "ctr"]),
        _long(R.top_device_makes(rep, country), "top_device_makes", ["country_code", "device_make"], ["clicks"]),
        _long(R.top_sites(rep, country), "top_sites", ["country_code", "app_site_name"], ["clicks"]),
        _long(R.clicks_by_creative_size(rep, country), "clicks_by_creative_size", ["creative_size"], ["clicks"]),
        _long(R.click_share_by_price_band(rep, country), "click_share_by_price_band", ["win_interval"],
              ["clicks", "share"]),
        _long(R.country_click_map(rep, countries), "country_click_map", ["ISO3", "NAME"],
              ["population_millions", "clicks", "wins", "click_share_pct", "click_class"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def _features(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feature table of all auctions: geography, local time, campaign days, languages and categories."""
    t = TableSet(spark, folder)
    table = checkpoint_table(auctions(spark, folder), spark, "study-auctions")
    return checkpoint_table(enrich.build_features(table, t.zones, t.countries), spark, "study-features")


def svd_svm_study(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Index strings, assemble vectors, rank-k SVD, LIBSVM write/read, linear SVM.

    Reports the singular values and the SVM's accuracy on its training rows.
    """
    rows = select_features(_features(spark, folder), "indexed")
    text, numbers = text_and_numbers(rows)
    indexed = index_strings(rows.withColumns({c: F.col(c).cast("string") for c in text}), text)
    cols = [f"{c}Index" for c in text]
    prepared = indexed.select(
        F.when(F.col("click") >= 1, 1.0).otherwise(0.0).alias("label"),
        F.array(*[F.col(c).cast("double") for c in cols],
                *[F.coalesce(indexed[f"`{c.replace('`', '``')}`"].cast("double"), F.lit(0.0)) for c in numbers]).alias("x"))
    prepared = checkpoint_table(prepared, spark, "svm-study")
    size = len(cols) + len(numbers)
    s, _ = L.svd_from_gram(L.gram_matrix(prepared, "x", size), k)
    path = new_output_path(spark, "svm-study-libsvm")
    write_libsvm(prepared, path, features="x")
    back = read_libsvm(spark, path, size, as_array=False)
    svm = LinearSVC(maxIter=20, regParam=0.1, tol=5e-5, standardization=True).fit(back)
    acc = svm.transform(back).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    rows = [("singular_value", str(i + 1), float(v)) for i, v in enumerate(s)]
    rows += [("training_accuracy", None, float(acc)), ("training_rows", None, float(back.count()))]
    return spark.createDataFrame(rows, "metric string, item string, value double")


def tree_error_retraining(spark: SparkSession, folder: str, target_f1: float = 0.4,
                          max_rounds: int = 10, threshold: float = 0.1, seed: int = 1234) -> DataFrame:
    """Fit a tree of any depth, move sampled errors from the pool into training, refit; F1 per round.

    The pool is 30% of auctions; each round scores the pool at ``threshold``,
    stops once positive-class F1 reaches ``target_f1``, and otherwise moves
    10% of false negatives and 20% of false positives (seeded, exact counts)
    into training.  Tables are written out each round to keep lineage short.
    """
    design, a = fit_recipe(_features(spark, folder), "tree_loop")
    data = split_train_test(a, 0.3, seed, salt="pool").select(
        "auction_id", "label", "split", D.feature_array(design).alias("x"))
    data = checkpoint_table(data, spark, "retrain")
    train = data.filter(F.col("split") == "train").drop("split")
    pool = data.filter(F.col("split") == "test").drop("split")
    out = []
    for r in range(1, max_rounds + 1):
        scored = grow_tree(train, design.size, seed=seed).score(pool).select("auction_id", F.col("label").cast("int").alias("label"),
                               (F.col("score") >= threshold).cast("int").alias("prediction"))
        scored = checkpoint_table(scored, spark, "retrain-scored")
        f1 = metrics.positive_f1(scored, split=None).first()["f1"]
        out.append((r, float(f1), train.count(), pool.count()))
        if f1 >= target_f1 or r == max_rounds:
            break
        moved = checkpoint_table(sample_errors(scored, 0.1, 0.2, seed + r).select("auction_id"), spark, "retrain-moved")
        train = train.unionByName(pool.join(moved, "auction_id", "left_semi"))
        pool = pool.join(moved, "auction_id", "left_anti")
        train = checkpoint_table(train, spark, "retrain-train")
        pool = checkpoint_table(pool, spark, "retrain-pool")
    return spark.createDataFrame(out, "round int, f1 double, train_rows bigint, pool_rows bigint")


def _vec(col: str):
    return array_to_vector(F.col(col))


# Model comparison studies ------------------------------------------------------------


def _metric_rows(scored: DataFrame) -> DataFrame:
    """Accuracy, per-class report and confusion counts of every model and split, long form.

    One aggregate over ``(model, split, label, prediction)``; the metrics are
    ratios of its few counts.
    """
    counts = scored.groupBy("model", "split").agg(*[
        F.count_if((F.col("label") == a) & (F.col("prediction") == p)).cast("double").alias(f"n{a}{p}") for a in (0, 1) for p in (0, 1)])
    ratio = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    c = lambda a, p: F.col(f"n{a}{p}")
    values = {"accuracy": ratio(c(0, 0) + c(1, 1), c(0, 0) + c(0, 1) + c(1, 0) + c(1, 1))}
    for k in (0, 1):
        hit, missed, false = c(k, k), c(k, 1 - k), c(1 - k, k)
        values |= {f"{k} precision": ratio(hit, hit + false), f"{k} recall": ratio(hit, hit + missed),
                   f"{k} f1": ratio(2 * hit, 2 * hit + false + missed)}
        values |= {f"label {k} predicted_{p}": c(k, p) for p in (0, 1)}
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in values.items()])
    return counts.select("model", "split", F.inline(pairs))


def _reduced(spark: SparkSession, folder: str, k: int, seed: int):
    """Split 5% validation, 15% test, rest train; SVD of normalised rows fitted on train."""
    rows = split_creative_size(select_features(_features(spark, folder), "comparison")).drop("creative_size")
    rows = quantile_buckets(rows, "win_price").withColumn("win_price", F.col("win_price_bucket").cast("string"))
    a = D.labelled(rows.drop("win_price_bucket", "win_price_lower", "win_price_upper"))
    design = D.fit_design(a, *text_and_numbers(a))
    outer = split_train_test(a, 0.05, seed, salt="validation")
    inner = split_train_test(outer.filter(F.col("split") == "train").drop("split"), 0.15, seed, salt="test")
    parts = outer.filter(F.col("split") == "test").withColumn("split", F.lit("validation")).unionByName(inner)
    rows = parts.select("auction_id", F.col("label").cast("int").alias("label"), "split",
                        normalize_array(D.feature_array(design)).alias("x"))
    rows = checkpoint_table(rows, spark, "study-rows")
    _, v = L.svd_from_gram(L.gram_matrix(rows.filter(F.col("split") == "train"), "x", design.size),
                           min(k, design.size))
    proj = L.project(rows, "auction_id", "x", v, out="p")
    reduced = (rows.select("auction_id", "label", "split").join(proj, "auction_id")
               .select("auction_id", "label", "split", normalize_array(F.col("p")).alias("features")))
    return checkpoint_table(reduced, spark, "study-reduced"), v.shape[1]


def five_model_comparison(spark: SparkSession, folder: str, seed: int = 42, boost_rounds: int = 100) -> DataFrame:
    """Linear SVM, feature-eliminated logistic, AdaBoost, Gaussian NB and MLP on one split.

    The feature table's sizes are split into width and height and its prices
    into deciles.  Features are the 15 leading SVD components of L2-normalised rows
    (fitted on training rows), normalised again; training rows are
    rebalanced with SMOTE then Tomek-link cleaning.  Reports accuracy on
    train, test and validation, and per-class metrics and confusion counts.
    """
    from pyspark.ml.classification import NaiveBayes

    from bidlens.ml.boosting import fit_adaboost
    from bidlens.ml.mlp import fit_mlp
    from bidlens.ml.resample import remove_tomek_links, smote

    data, k = _reduced(spark, folder, 15, seed)
    train = data.filter(F.col("split") == "train").select("auction_id", "label", "features")
    balanced = remove_tomek_links(checkpoint_table(smote(train, 5, seed), spark, "study-smote"))
    balanced = checkpoint_table(balanced.select(
        F.coalesce(F.col("auction_id"), F.concat(F.lit("~"), F.col("_syn_key"))).alias("auction_id"),
        F.col("label").cast("double").alias("label"), F.col("features").alias("x")), spark, "study-balanced")
    fit_rows = balanced.withColumn("features", _vec("x"))
    rows = data.select("auction_id", "split", F.col("label").cast("int").alias("label"), F.col("features").alias("x")) \
               .withColumn("features", _vec("x"))

    def as_scored(model, df, threshold=0.5, strict=False):
        pred = (F.col("score") > threshold) if strict else (F.col("score") >= threshold)
        return df.select(F.lit(model).alias("model"), "split", "label", pred.cast("int").alias("prediction"))

    def sliced(df, keep):
        return df.withColumn("features", _vec_of("x", keep))

    def fit_reduced():
        ranks = dict(recursive_elimination(balanced.select("label", "x"), [f"c{i}" for i in range(k)]))
        keep = [i for i in range(k) if ranks[f"c{i}"] == 1]
        return M.fit_logistic(with_weights(sliced(fit_rows, keep)), weight="weight"), keep

    # independent fits of many short jobs each, so they share the cluster
    with ThreadPoolExecutor() as pool:
        fits = [pool.submit(f) for f in (
            lambda: M.fit_linear_svm(fit_rows), fit_reduced, lambda: fit_adaboost(balanced, k, boost_rounds),
            lambda: NaiveBayes(modelType="gaussian").fit(fit_rows), lambda: fit_mlp(balanced, k, (15, 30, 18)))]
        svm, (rfe, keep), boost, nb, mlp = [f.result() for f in fits]
    scored = [
        as_scored("linear_svm", M.positive_margin(svm, rows), threshold=0.0, strict=True),
        as_scored("rfe_logistic", M.positive_probability(rfe, sliced(rows, keep))),
        as_scored("adaboost", boost.score(rows), strict=True),
        as_scored("gaussian_nb", M.positive_probability(nb, rows)),
        as_scored("mlp", rows.select("auction_id", "split", "label").join(mlp.score(rows, "auction_id"), "auction_id")),
    ]
    return _metric_rows(checkpoint_table(reduce(DataFrame.union, scored), spark, "study-scored"))


def with_weights(df: DataFrame) -> DataFrame:
    from bidlens.ml.transforms import with_class_weight
    return with_class_weight(df, "label", "weight")


def _vec_of(col: str, idx: list[int]):
    return array_to_vector(F.array(*[F.col(col)[i] for i in idx]))


def mlp_error_retraining(spark: SparkSession, folder: str, target_f1: float = 0.4, max_rounds: int = 10,
                         seed: int = 1234) -> DataFrame:
    """Error-driven retraining around a tanh MLP trained after SMOTE oversampling.

    Same loop as :func:`tree_error_retraining`: 30% pool, F1 of the positive
    class on the pool per round, 10% of false negatives and 20% of false
    positives moved into training; each round's MLP trains until it stops
    improving.
    """
    from bidlens.ml.mlp import fit_mlp
    from bidlens.ml.resample import smote

    design, a = fit_recipe(_features(spark, folder), "perceptron_loop")
    data = split_train_test(a, 0.3, seed, salt="pool").select(
        "auction_id", F.col("label").cast("int").alias("label"), "split", D.feature_array(design).alias("features"))
    data = checkpoint_table(data, spark, "mlp-retrain")
    train = data.filter(F.col("split") == "train").drop("split")
    pool = data.filter(F.col("split") == "test").drop("split")
    over = smote(train, 5, seed).select(F.col("label").cast("double").alias("label"), F.col("features").alias("x"))
    fit_rows = checkpoint_table(over, spark, "mlp-retrain-smote")
    out = []
    for r in range(1, max_rounds + 1):
        model = fit_mlp(fit_rows, design.size, (15, 30, 18), seed=r)
        scores = model.score(pool.withColumn("x", F.col("features")), "auction_id")
        scored = pool.select("auction_id", "label").join(scores, "auction_id").select(
            "auction_id", "label", (F.col("score") >= 0.5).cast("int").alias("prediction"))
        scored = checkpoint_table(scored, spark, "mlp-retrain-scored")
        f1 = metrics.positive_f1(scored, split=None).first()["f1"]
        out.append((r, float(f1), train.count(), pool.count()))
        if f1 >= target_f1 or r == max_rounds:
            break
        moved = checkpoint_table(sample_errors(scored, 0.1, 0.2, seed + r).select("auction_id"), spark, "retrain-moved")
        gained = pool.join(moved, "auction_id", "left_semi")
        train = checkpoint_table(train.unionByName(gained), spark, "mlp-retrain-train")
        fit_rows = checkpoint_table(fit_rows.unionByName(gained.select(
            F.col("label").cast("double").alias("label"), F.col("features").alias("x"))), spark, "mlp-retrain-fit")
        pool = checkpoint_table(pool.join(moved, "auction_id", "left_anti"), spark, "mlp-retrain-pool")
    return spark.createDataFrame(out, "round int, f1 double, train_rows bigint, pool_rows bigint")


def logistic_click_study(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Logistic study: profile, encode, reduce, split, fit, oversample, refit, tune, report.

    Returns (stage, metric, value): level profile summary, explained
    variance of the 20 components, then test accuracy, positive F1 and AUC
    of the plain fit, the fit after SMOTE and the tuned fit (the whole
    grid of candidates, compared by five stratified folds on training rows).
    """
    from bidlens.ml.resample import smote
    from bidlens.ml.tuning import grid_search_logistic
    from bidlens.operators.profile import profile_cardinality
    from bidlens.operators.sampling import stratified_folds

    design, a = fit_recipe(_features(spark, folder), "logistic")
    prof = profile_cardinality(a).groupBy("kind").count().collect()
    rows = [("profile", f"columns_{r['kind']}", float(r["count"])) for r in prof]
    base = split_train_test(a, 0.33, seed, salt="study").select(
        "auction_id", F.col("label").cast("int").alias("label"), "split",
        normalize_array(D.feature_array(design)).alias("x"))
    base = checkpoint_table(base, spark, "logit-study")
    tr = base.filter(F.col("split") == "train")
    k = min(20, design.size)
    _, v = L.svd_from_gram(L.gram_matrix(tr, "x", design.size), k)
    proj = L.project(base, "auction_id", "x", v, out="features")
    total = sum(L.column_variances(tr, "x", design.size))
    comp = L.column_variances(L.project(tr, "auction_id", "x", v), "projection", k)
    rows.append(("svd", "explained_variance", float(sum(comp) / total) if total else 0.0))
    data = checkpoint_table(base.select("auction_id", "label", "split").join(proj, "auction_id"), spark, "logit-proj")
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test").withColumn("label", F.col("label").cast("double")) \
               .withColumn("features", _vec("features"))

    def report(stage, model):
        s = M.positive_probability(model, test).select(
            "auction_id", F.col("label").cast("int").alias("label"), "score",
            (F.col("score") >= 0.5).cast("int").alias("prediction"))
        acc = s.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
        f1 = metrics.positive_f1(s, split=None).first()["f1"]
        rows.extend([(stage, "test_accuracy", float(acc)), (stage, "test_positive_f1", float(f1)),
                     (stage, "test_auc", float(metrics.roc_auc_value(s) or float("nan")))])

    plain = train.withColumn("label", F.col("label").cast("double")).withColumn("features", _vec("features"))
    report("plain", M.fit_logistic(plain))
    over = smote(train.select("auction_id", "label", "features"), 5, seed)
    over = checkpoint_table(over.select(F.col("label").cast("double").alias("label"), "features"),
                            spark, "logit-smote").withColumn("features", _vec("features"))
    report("smote", M.fit_logistic(over))
    folds = stratified_folds(train.select("auction_id", "label", "features"), 5, seed)
    grid = grid_search_logistic(folds, k, features="features")
    best = next(r for r in grid if r["best"])
    rows.append(("tuned", "best_C", best["C"]))
    report("tuned", M.fit_logistic(plain, best["C"], best["penalty"], best["max_iter"]))
    return spark.createDataFrame(rows, "stage string, metric string, value double")

"""Laws that fitted models and feature transforms keep, on the smallest tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from bidlens.ml import design as D
from bidlens.operators import profile
from bidlens.operators.sampling import sample_errors
from bidlens.plans import modelling, prep


def test_gaussian_nb_equals_plain_moments(spark, tiny_folder):
    design, table = modelling.prepared(spark, tiny_folder)
    by_class = defaultdict(list)
    for r in table.where("NOT held_out").collect():
        by_class[int(r["label"])].append(r["x"])
    rows = [x for own in by_class.values() for x in own]

    def moments(values):
        mean = math.fsum(values) / len(values)
        return mean, math.fsum((v - mean) ** 2 for v in values) / len(values)

    added = 1e-9 * max(moments([x[i] for x in rows])[1] for i in range(design.size))
    result = modelling.fit_gaussian_nb(spark, tiny_folder).collect()
    assert len(result) == len(by_class) * design.size
    for r in result:
        own = [x[design.names.index(r["feature"])] for x in by_class[r["label"]]]
        mean, variance = moments(own)
        assert r["prior"] == pytest.approx(len(own) / len(rows)) and r["mean"] == pytest.approx(mean, abs=1e-9)
        assert r["variance"] == pytest.approx(variance + added, rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("job", ["fit_linear_svm", "fit_decision_tree"])
def test_held_out_auctions_are_scored_once(spark, tiny_folder, job):
    _, table = modelling.prepared(spark, tiny_folder)
    held = {r["auction_id"]: int(r["label"]) for r in table.where("held_out").collect()}
    rows = getattr(modelling, job)(spark, tiny_folder).collect()
    assert {r["auction_id"]: r["label"] for r in rows} == held and len(rows) == len(held)
    border = (lambda s: s > 0) if job == "fit_linear_svm" else (lambda s: s >= 0.5)
    assert all(r["prediction"] == border(r["score"]) for r in rows)


def test_boosting_scores_are_vote_shares(spark, tiny_folder):
    rows = modelling.fit_adaboost(spark, tiny_folder, rounds=3).collect()
    assert rows and all(0 <= r["score"] <= 1 and r["prediction"] == (r["score"] > 0.5) for r in rows)


def test_coefficients_name_every_feature(spark, tiny_folder):
    design, _ = modelling.prepared(spark, tiny_folder)
    names = [r["feature"] for r in modelling.logistic_coefficients(spark, tiny_folder).collect()]
    assert Counter(names) == Counter([*design.names, "(intercept)"])


def test_explained_variance_adds_up(spark, tiny_folder):
    rows = modelling.explained_variance(spark, tiny_folder).orderBy("component").collect()
    assert [r["component"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1]["cumulative_ratio"] == pytest.approx(sum(r["explained_variance_ratio"] for r in rows)) and rows[-1]["cumulative_ratio"] <= 1 + 1e-9


def test_normalized_rows_have_length_one_or_zero(spark, tiny_folder):
    lengths = [math.hypot(*r["features"]) for r in prep.normalize_rows(spark, tiny_folder).collect()]
    assert lengths and all(n == pytest.approx(1) or n == 0 for n in lengths)


def test_profile_of_empty_and_constant_columns(spark):
    schema = "auction_id string, a int, b string, c double"
    levels = lambda rows: {r["column"]: (r["levels"], r["kind"]) for r in profile.profile_cardinality(spark.createDataFrame(rows, schema)).collect()}
    assert levels([]) == {"a": (0, "numeric"), "b": (0, "categorical"), "c": (0, "numeric")}
    assert levels([("x", 1, None, None), ("y", None, None, None)]) == {"a": (2, "binary"), "b": (1, "categorical"), "c": (1, "numeric")}


def test_profile_stacks_columns_of_all_types(spark):
    df = spark.sql("""SELECT * FROM VALUES ('1', 1, 0.0D, true, TIMESTAMP_NTZ '2026-11-22 00:00:00'), ('1 ', 2, -0.0D, true, NULL),
                      ('1', 3, double('NaN'), NULL, TIMESTAMP_NTZ '2026-11-22 00:00:00.000001') AS t(`a.b`, i, d, flag, at)""")
    profiled = profile.profile_cardinality(df)
    assert {r["column"]: r["levels"] for r in profiled.collect()} == {"a.b": 2, "i": 3, "d": 2, "flag": 2, "at": 3}
    # no copy of each whole row for each column
    assert "Expand" not in profiled._jdf.queryExecution().optimizedPlan().toString()


def test_error_samples_have_exact_sizes(spark):
    rows = [(f"a{k}", k % 2, (k // 2) % 2) for k in range(403)]
    scored = spark.createDataFrame(rows, "auction_id string, label int, prediction int")
    errors = Counter("fn" if y else "fp" for _, y, p in rows if y != p)
    first, again = (sample_errors(df, 0.1, 0.2, 7).collect() for df in (scored, scored.repartition(5)))
    assert Counter(r["error_kind"] for r in first) == {"fn": round(0.1 * errors["fn"]), "fp": round(0.2 * errors["fp"])}
    assert {r["auction_id"] for r in first} == {r["auction_id"] for r in again}


def test_design_counts_null_as_a_level(spark):
    rows = spark.createDataFrame([("x", 1.0), (None, None)], "os string, win_price double")
    design = D.fit_design(rows, ["os"], ["win_price"])
    assert design.names == ("win_price", "os=null", "os=x")
    assert [r[0] for r in rows.select(D.feature_array(design)).collect()] == [[1.0, 0.0, 1.0], [0.0, 1.0, 0.0]]


def test_design_has_one_expression_for_each_text_column(spark):
    rows = spark.createDataFrame([(f"v{k}", 1.0) for k in range(30)], "os string, win_price double")
    design = D.fit_design(rows, ["os"], ["win_price"])
    arrays = rows.select("os", D.feature_array(design).alias("x"))
    assert all(r["x"] == [1.0, *[float(name == f"os={r['os']}") for name in design.names[1:]]] for r in arrays.collect())
    assert arrays._jdf.queryExecution().analyzed().toString().count("coalesce(cast(os") + \
        arrays._jdf.queryExecution().analyzed().toString().count("coalesce(os") == 1

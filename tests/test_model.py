"""Folds, category index, AUC and the model pipeline on small built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from orderlake.operators import model
from orderlake.plans import jobs, queries
from orderlake.plans.lake import Lake


def test_folds_do_not_depend_on_partitioning(spark):
    df = spark.range(1, 3000).withColumnRenamed("id", "order_id")
    a = model.with_folds(df.coalesce(1)).select("order_id", "fold").collect()
    b = model.with_folds(df.repartition(7)).select("order_id", "fold").collect()
    assert sorted(a) == sorted(b)
    share = sum(r["fold"] == "train" for r in a) / len(a)
    assert 0.65 < share < 0.75


def test_category_index_frequency_then_name(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "category string")
    got = {r["category"]: r["category_index"] for r in model.category_index(df).collect()}
    assert got == {"c": 0.0, "Unknown": 1.0, "a": 2.0, "b": 3.0}
    fitted = StringIndexer(inputCol="category", outputCol="i", handleInvalid="keep",
                           stringOrderType="frequencyDesc").fit(df.na.fill("Unknown"))
    assert fitted.labels == ["c", "Unknown", "a", "b"]
    unseen = fitted.transform(spark.createDataFrame([("z",)], "category string")).first()["i"]
    assert unseen == 4.0


def test_exact_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)],
                               "probability_1 double, label int")
    assert model.exact_auc(df) == pytest.approx(0.875)
    one_class = spark.createDataFrame([(0.1, 0), (0.5, 0)], "probability_1 double, label int")
    assert model.exact_auc(one_class) is None


def test_one_class_training_fold_is_an_error(spark):
    df = spark.createDataFrame([(1, 1, 2.0, 30, "a", 2.0)],
                               "order_id long, quantity int, price double, age int, category string, total_amount double")
    with pytest.raises(ValueError):
        model.fit(model.with_label(df))


def test_threshold_setting_falls_back():
    assert model.resolve_threshold("75") == 75.0
    assert model.resolve_threshold("abc") == 50.0
    assert model.resolve_threshold(None) == 50.0
    assert model.resolve_threshold("nan") == 50.0


def test_fit_score_reload(spark, workdir):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        q = rnd.randint(1, 6)
        p = round(rnd.uniform(1, 40), 2)
        rows.append((i, None if i % 50 == 0 else q, p, None if i % 9 == 0 else rnd.randint(18, 80),
                     None if i % 13 == 0 else rnd.choice(["a", "b", "c"]), q * p))
    df = spark.createDataFrame(rows, "order_id long, quantity int, price double, age int, "
                                     "category string, total_amount double")
    rows_l = model.with_folds(model.with_label(df))
    train = rows_l.filter(F.col("fold") == "train")
    fitted = model.fit(train)
    scored = model.score(fitted, rows_l)
    auc = model.exact_auc(scored)
    assert auc > 0.9
    p = scored.select("probability").collect()
    assert all(abs(sum(r[0]) - 1.0) < 1e-9 and min(r[0]) >= 0 for r in p)
    path = f"{workdir}/model"
    fitted.write().overwrite().save(path)
    again = model.score(PipelineModel.load(path), rows_l)
    a = sorted((r["order_id"], r["probability_1"]) for r in scored.collect())
    b = sorted((r["order_id"], r["probability_1"]) for r in again.collect())
    assert all(x[0] == y[0] and x[1] == pytest.approx(y[1], rel=1e-12) for x, y in zip(a, b))
    # probability equals the sigmoid of the fitted linear term
    terms = dict(model.coefficients(fitted))
    feats = model.features_table(rows_l, fitted).select("order_id", "features").collect()
    by_id = dict(a)
    import math
    for r in feats[:20]:
        z = terms["intercept"] + sum(terms[n] * v for n, v in zip(model.FEATURES, r["features"]))
        assert by_id[r["order_id"]] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-9)


def test_compare_features_skips_or_fills(spark, sf_small):
    found = {(r.features, r.missing): r
             for r in queries.compare_large_order_features(spark, sf_small).collect()}
    assert len(found) == 4
    for (features, missing), r in found.items():
        assert r.auc > (0.9 if "quantity" in features else 0.75)
        filled = found[features, "fill"]
        assert (r.train_rows < filled.train_rows) == (missing == "skip")
    rows = Lake(spark, sf_small).training_set
    for features in (["quantity", "price", "age", "category_index"], ["price", "age", "category_index"]):
        complete = model.with_folds(rows).dropna(subset=features[:-1]).where("fold = 'test'").count()
        assert found[",".join(features), "skip"].test_rows == complete


def test_missing_error_fails_on_a_null(spark, sf_small):
    rows = model.with_label(Lake(spark, sf_small).training_set)
    with pytest.raises(Exception, match="null"):
        model.fit(rows, missing="error")


def test_tuning_saves_the_best_candidate(spark, sf_small, workdir):
    rows = Lake(spark, sf_small).training_set
    found = jobs.tune_large_order_model(rows, f"{workdir}/model").collect()
    best = max(found, key=lambda r: r.mean_auc)
    assert [r.candidate for r in found if r.chosen] == [best.candidate]
    assert best.test_auc > 0.9 and all(r.test_auc is None for r in found if not r.chosen)
    test = model.with_folds(model.with_label(rows)).where("fold = 'test'")
    again = model.exact_auc(model.score(PipelineModel.load(f"{workdir}/model"), test))
    assert abs(again - best.test_auc) < 1e-9

"""Splits of the model table, and small forests that are saved and loaded."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelens.operators.quotes import QUOTE_KEY
from farelens.plans import models as MD

SMALL = MD.ForestSettings(num_trees=5, max_depth=4)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    labels = ["no"] * 3000 + ["a"] * 600 + ["b"] * 110 + [None] * 150 + ["c", "d", "d"]
    rows = [("B", f"F{k}", rng.choice("xyz"), None, float(k % 7), rng.choice("pq"), rng.choice("rs"), label) for k, label in enumerate(labels)]
    names = [*QUOTE_KEY, "departure_airport_code", "destination_airport_code", MD.CLS_TARGET]
    return spark.createDataFrame(rows, ", ".join(f"{n} {'double' if n == 'ticket_price' else 'string'}" for n in names))


def test_each_label_keeps_its_shares(spark, rows):
    split = MD.split_train_test(rows).collect()
    assert len(split) == rows.count()
    tests, folds, sizes = Counter(), Counter(), Counter()
    for r in split:
        label = r[MD.CLS_TARGET]
        sizes[label] += 1
        tests[label] += r["split"] == "test"
        folds[r["fold"]] += r["split"] == "train"
        assert (r["fold"] is None) == (r["split"] == "test")
    assert all(abs(tests[x] - 0.3 * n) <= 0.5 for x, n in sizes.items())
    trained = len(split) - sum(tests.values())
    assert all(abs(folds[k] - trained / 10) <= len(sizes) for k in range(10))


def test_split_depends_on_the_rows_alone(rows):
    columns = [*QUOTE_KEY, "split", "fold"]
    first = sorted(map(tuple, MD.split_train_test(rows).select(*columns).collect()), key=repr)
    again = MD.split_train_test(rows.repartition(7, F.rand(1)).orderBy(F.rand(2))).select(*columns)
    assert first == sorted(map(tuple, again.collect()), key=repr)
    assert first != sorted(map(tuple, MD.split_train_test(rows, seed=5).select(*columns).collect()), key=repr)


def test_routes_stay_on_one_side(rows):
    split = MD.split_train_test(rows, unit="route")
    assert split.groupBy("departure_airport_code", "destination_airport_code").agg(F.count_distinct("split", F.coalesce("fold", F.lit(-1))).alias("n")).where("n != 1").isEmpty()


def test_counted_copies_give_the_same_tree(spark):
    rng = random.Random(8)
    rows = [(rng.choice("xy"), rng.choice("pq"), rng.choice("abc"), rng.randrange(7), rng.choice("KLM")) for _ in range(600)]
    columns = [*MD.CATEGORICAL, MD.NUMERIC, MD.CLS_TARGET]
    train = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == MD.NUMERIC else 'string'}" for c in columns))
    one = MD.ForestSettings(1, 7, 4, False, "all")
    counted, plain = MD.fit_classifier(train, one).stages[-2], MD.classifier_pipeline(train, one).fit(train).stages[-1]
    assert counted.getWeightCol() == "copies" and counted.totalNumNodes > 30
    assert counted.toDebugString.split("\n")[1:] == plain.toDebugString.split("\n")[1:]


def test_regressor_learns_from_counted_rows_in_several_fits(spark, tmp_path):
    rng = random.Random(9)
    rows = [(rng.choice("xy"), rng.choice("pq"), rng.choice("abc"), rng.randrange(7), rng.random()) for _ in range(900)]
    columns = {**dict.fromkeys(MD.CATEGORICAL, "string"), MD.NUMERIC: "bigint", MD.REG_TARGET: "double"}
    train = spark.createDataFrame(rows, ", ".join(f"{c} {kind}" for c, kind in columns.items()))

    def predicted(model):
        return [r["prediction"] for r in model.transform(train).orderBy(*columns).collect()]

    one = MD.ForestSettings(1, 5, 1, False, "all")
    assert predicted(MD.fit_regressor(train, one)) == pytest.approx(predicted(MD.regressor_pipeline(train, one).fit(train)))

    model = MD.fit_regressor(train, MD.ForestSettings(2 * MD.TREES_AT_ONCE + 1, 3))
    forest = model.stages[-1]
    assert forest.getWeightCol() == "copies" and len(forest.trees) == forest.getNumTrees == 2 * MD.TREES_AT_ONCE + 1
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in forest.trees}) > MD.TREES_AT_ONCE
    features = model.transform(train).first()["features"]
    assert forest.predict(features) == pytest.approx(sum(tree.predict(features) for tree in forest.trees) / len(forest.trees))
    model.write().save(f"{tmp_path}/model")
    assert predicted(type(model).load(f"{tmp_path}/model")) == predicted(model)


def test_small_forests_beat_constants_and_reload(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    quality = {r["model"]: r for r in MD.train_models(spark, root, f"{tmp_path}/m", 0, SMALL, SMALL).collect()}
    assert quality["regressor"]["value"] < quality["regressor"]["baseline"]
    assert quality["classifier"]["value"] >= quality["classifier"]["baseline"]
    compared = MD.persist_models(spark, root, f"{tmp_path}/p", SMALL, SMALL).collect()
    assert {r["model"] for r in compared} == {"regressor", "classifier"}
    assert all(r["before"] == r["after"] is not None for r in compared)
    assert not any(math.isnan(float(r["before"])) for r in compared if r["model"] == "regressor")

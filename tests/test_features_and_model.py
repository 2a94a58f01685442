"""Feature encoding, the stump model and training guards."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array

from riskweave.operators import features, prepare, training
from riskweave.plans import history as history_jobs
from riskweave.plans import model as model_jobs


def test_encoding_fixture(spark):
    # made-up rows for the test: categories b, b, c, a and a missing one
    train = spark.createDataFrame([("b", 1.0), ("b", 1.0), ("c", 1.0), ("a", 1.0), (None, 1.0)], "cat string, x double")
    fitted = features.feature_pipeline(categorical=["cat"], numerics=["x"]).fit(train)
    assert features.model_vocabulary(fitted) == [("cat", ["b", "a", "c"])]
    probe = spark.createDataFrame(
        [(1, "a", 1.0), (2, "c", 1.0), (3, "zzz", 1.0), (4, None, 1.0), (5, "b", float("inf")),
         (6, "b", None), (7, "b", float("nan"))], "id int, cat string, x double")
    got = {r["id"]: r["features"] for r in features.encoded_features(fitted, probe, keep=("id",)).collect()}
    assert got == {1: [1.0, 0.0, 1.0, 0.0], 2: [1.0, 0.0, 0.0, 1.0], 3: [1.0, 0.0, 0.0, 0.0],
                   4: [1.0, 0.0, 0.0, 0.0], 5: [float("inf"), 1.0, 0.0, 0.0]}


def test_vocabulary_matches_string_indexer(spark, odd):
    hist = history_jobs.load(spark, odd)
    fitted = features.feature_pipeline().fit(hist)
    rows = features.vocabulary(hist).collect()
    ours = {}
    for r in rows:
        ours.setdefault(r["column_name"], {})[r["label_index"]] = r["label"]
        assert r["vector_width"] == len([x for x in rows if x["column_name"] == r["column_name"]])
    for col, labels in features.model_vocabulary(fitted):
        assert [ours[col][i] for i in range(len(labels))] == labels


def test_encoded_features_layout(spark, sf001):
    vocab = {(r["column_name"], r["label"]): (r["label_index"], r["vector_width"])
             for r in history_jobs.category_vocabulary(spark, sf001).collect()}
    widths = {c: w for (c, _), (_, w) in vocab.items()}
    hist = {r["_c0"]: r for r in history_jobs.load(spark, sf001).collect()}
    got = model_jobs.encoded_features(spark, sf001).collect()
    assert len(got) == history_jobs.feature_drop_count(spark, sf001).first()["rows_kept"]
    for row in got[:200]:
        h = hist[row["_c0"]]
        want = [h["amt"], h["lat"], h["long"], float(h["city_pop"])]
        for c in ("category", "gender", "state"):
            block = [0.0] * widths[c]
            if h[c] is not None:
                block[vocab[(c, h[c])][0]] = 1.0
            want += block
        assert row["features"] == want


def test_stump_probabilities_follow_weights(spark, sf01):
    rows = {r["high_amount"]: r for r in model_jobs.stump_fit_probabilities(spark, sf01).collect()}
    w = history_jobs.imbalance_ratio(spark, sf01).first()["ratio"]
    for side in (True, False):
        r = rows[side]
        assert r["probability"] == pytest.approx(r["pos"] * w / (r["pos"] * w + r["neg"]), rel=1e-9)


def test_stump_scores_events_by_side(spark, sf01):
    sides = {r["high_amount"]: r["probability"] for r in model_jobs.stump_fit_probabilities(spark, sf01).collect()}
    for r in model_jobs.stump_scored_events(spark, sf01).collect():
        p = sides[r["amt"] > 150] * 100
        assert r["fraud_probability"] == pytest.approx(p, rel=1e-12)
        assert r["ml_prediction"] == (1 if r["fraud_probability"] > 50 else 0)


def test_training_refuses_one_class(spark):
    df = spark.createDataFrame([(0,), (0,)], "is_fraud int")
    with pytest.raises(ValueError):
        prepare.class_weight_ratio(df)


def test_class_weights_balance_classes(spark, sf01):
    totals = {r["is_fraud"]: r for r in history_jobs.class_weight_totals(spark, sf01).collect()}
    assert totals[1]["total_weight"] == pytest.approx(totals[0]["row_count"], rel=1e-9)


def test_save_overwrites_and_failed_load_raises(spark, scratch_dir):
    df = spark.createDataFrame([(float(i), i % 2, 1.0) for i in range(20)], "amt double, is_fraud int, classWeight double")
    model = training.stump_pipeline(threshold=10.0).fit(df)
    path = f"{scratch_dir}/m"
    training.save_model(model, path)
    with pytest.raises(Exception):
        training.save_model(model, path)
    training.save_model(model, path, overwrite=True)
    from riskweave.operators.scoring import require_model
    a = model.transform(df).select(vector_to_array("probability")[1].alias("p")).collect()
    b = require_model(path).transform(df).select(vector_to_array("probability")[1].alias("p")).collect()
    assert a == b
    with pytest.raises(RuntimeError):
        require_model(f"{scratch_dir}/missing")


def test_tuned_model_reports(spark, sf001):
    grid = model_jobs.grid_search_validation(spark, sf001).collect()
    assert {(r["num_trees"], r["max_depth"]) for r in grid} == {(30, 6), (30, 8), (50, 6), (50, 8)}
    assert all(0.0 <= r["validation_auc_roc"] <= 1.0 for r in grid)
    best = model_jobs.best_model_choice(spark, sf001).first()
    top = max(r["validation_auc_roc"] for r in grid)
    first_top = min((r["num_trees"], r["max_depth"]) for r in grid if r["validation_auc_roc"] == top)
    assert (best["num_trees"], best["max_depth"]) == first_top
    split = model_jobs.random_train_test_split(spark, sf001)
    assert split.count() == history_jobs.history_row_count(spark, sf001).first()["row_count"]
    same = model_jobs.save_and_reload_model(spark, sf001).first()
    assert same["rows_differing"] == 0 and same["rows_scored"] > 0
    rep = model_jobs.train_risk_model(spark, sf001).first()
    kept_test = model_jobs.batch_score(spark, sf001).count()
    assert rep["tn"] + rep["fp"] + rep["fn"] + rep["tp"] == kept_test
    preview = model_jobs.prediction_preview(spark, sf001).collect()
    assert [r["_c0"] for r in preview] == sorted(r["_c0"] for r in preview)
    assert len(preview) == min(10, kept_test)


def test_fixed_forest_fits_training_rows(spark, sf01):
    row = model_jobs.forest_fit(spark, sf01).first()
    assert (row["num_trees"], row["max_depth"]) == (50, 8)
    assert row["train_auc_roc"] >= 0.80


def test_held_out_accuracy(spark, sf01):
    rep = model_jobs.train_risk_model(spark, sf01).first()
    assert rep["auc_roc"] >= 0.70
    assert rep["train_rows"] + rep["test_rows"] == history_jobs.history_row_count(spark, sf01).first()["row_count"]
    assert abs(rep["test_rows"] / (rep["train_rows"] + rep["test_rows"]) - 0.2) <= 0.02


def test_feature_importance_names_every_slot(spark, sf001):
    rows = model_jobs.feature_importance(spark, sf001).collect()
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    names = [r["feature_name"] for r in sorted(rows, key=lambda r: r["slot"])]
    assert names[:4] == ["amt", "lat", "long", "city_pop"]
    assert all(n.startswith(("category_vec_", "gender_vec_", "state_vec_")) for n in names[4:])


def test_training_inputs_skip_invalid_labels(spark):
    # made-up rows for the test, one with an invalid label
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 1, "a", "F", "NY", 0, 1.0), (1.0, 1.0, 1.0, 1, "a", "F", "NY", 2, 1.0),
                                (1.0, 1.0, 1.0, 1, "a", "F", "NY", None, 1.0)],
                               "amt double, lat double, long double, city_pop int, category string, gender string, "
                               "state string, is_fraud int, classWeight double")
    assert [r["is_fraud"] for r in model_jobs.training_inputs(df).collect()] == [0]


def test_weights_are_one_without_fraud_rows(spark, sf001, scratch_dir):
    legit = spark.read.parquet(f"{sf001}/card_history.parquet").where("is_fraud = 0").limit(50)
    legit.write.parquet(f"{scratch_dir}/card_history.parquet")
    assert {r.classWeight for r in history_jobs.class_weights(spark, scratch_dir).collect()} == {1.0}


def test_split_follows_the_table_as_it_grows(spark, sf001, scratch_dir):
    rows = spark.read.parquet(f"{sf001}/card_history.parquet")
    path = f"{scratch_dir}/card_history.parquet"
    rows.write.parquet(path)
    assert model_jobs.random_train_test_split(spark, scratch_dir).count() == rows.count()
    rows.write.mode("append").parquet(path)
    assert model_jobs.random_train_test_split(spark, scratch_dir).count() == 2 * rows.count()

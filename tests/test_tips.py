"""Test the tip model against reference least-squares and coordinate-descent fits on the full design matrix."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import least, lit

from cabrank.operators import regression
from cabrank.operators.regression import Penalties
from cabrank.plans.tips import features, queries, serving, training
from cabrank.plans.tips.equivalent_sql import TIP_FEATURE_ROWS
from cabrank.plans.tips.features import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from cabrank.plans.tips.model import PREDICTION, TipModel
from cabrank.schemas import SOURCE_TABLES
from cabrank.sources.datasets import read_source
from cabrank.sources.parquet_files import stream_parquet
from cabrank.streaming.outputs import BatchLog
from tests.support.builders import StreamHarness, create_source_df
from tests.support.compare import assert_same_rows, run_sql, to_tuples


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_labelled_features(spark, data_dir):
    return features.filter_labelled(
        features.build_feature_table(read_source(spark, data_dir, "yellow_trips"))
    )


def read_labelled_pandas(data_dir):
    return run_sql(
        f"{TIP_FEATURE_ROWS} AND tip_amount IS NOT NULL", data_dir
    ).to_pandas()


def build_design_matrix(pdf):
    """Build a design matrix with one column per model weight, keyed by (feature, category)."""
    columns = {("intercept", ""): np.ones(len(pdf))}
    columns |= {
        (name, ""): pdf[name].fillna(pdf[name].mean()) for name in NUMERIC_FEATURES
    }
    for name in CATEGORICAL_FEATURES:
        columns |= {
            (name, value): indicator
            for value, indicator in pd.get_dummies(pdf[name].fillna("_null")).items()
        }
    return pd.DataFrame(columns).astype(float)


def least_squares_residuals(pdf):
    design = build_design_matrix(pdf).to_numpy()
    labels = pdf[LABEL].to_numpy()
    return labels - design @ np.linalg.lstsq(design, labels, rcond=1e-9)[0]


def align_weights(weights_df, design):
    weights_by_key = {
        (row.feature, row.category): row.weight for row in weights_df.collect()
    }
    assert set(weights_by_key) == set(design.columns)
    return np.array([weights_by_key[key] for key in design.columns])


def cost(design, labels, weights, penalties):
    return np.sum((labels - design @ weights) ** 2) + penalties.of(weights[1:])


def coordinate_descent(design, labels, penalties):
    gram = design.T @ design
    xty = design.T @ labels
    weights = np.zeros(design.shape[1])
    for _ in range(500):
        for j in range(len(weights)):
            rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            l1, l2 = (penalties.l1, penalties.l2) if j else (0, 0)
            weights[j] = np.sign(rho) * max(abs(rho) - l1 / 2, 0) / (gram[j, j] + l2)
    return weights


def test_trained_weights_minimize_squared_error(spark, any_data_dir):
    pdf = read_labelled_pandas(any_data_dir)
    weights_df = queries.tip_model_train(spark, any_data_dir)
    residuals = pdf[LABEL] - build_design_matrix(pdf).to_numpy() @ align_weights(
        weights_df, build_design_matrix(pdf)
    )
    assert np.mean(residuals**2) == pytest.approx(
        np.mean(least_squares_residuals(pdf) ** 2)
    )
    fill_values = {
        row.feature: row.fill_value
        for row in weights_df.where("fill_value IS NOT NULL").collect()
    }
    assert fill_values == pytest.approx(
        {name: pdf[name].mean() for name in NUMERIC_FEATURES}
    )


def test_metrics_match_least_squares_reference(spark, any_data_dir):
    pdf = read_labelled_pandas(any_data_dir)
    residuals = least_squares_residuals(pdf)
    variance = np.var(pdf[LABEL])
    mse = np.mean(residuals**2)
    expected = (
        len(pdf),
        np.mean(abs(residuals)),
        mse,
        1 - mse / variance,
        1 - np.var(residuals) / variance,
    )
    assert to_tuples(queries.tip_model_evaluate(spark, any_data_dir)) == [
        pytest.approx(expected)
    ]


def test_predictions_match_least_squares_reference(spark, any_data_dir):
    scored = to_pandas(queries.tip_model_predict(spark, any_data_dir))
    assert (
        scored.drop(columns=PREDICTION)
        .count()
        .equals(read_labelled_pandas(any_data_dir).count())
    )
    np.testing.assert_allclose(
        scored[LABEL] - scored[PREDICTION], least_squares_residuals(scored), atol=1e-6
    )


def test_explanations_list_top_attributions_and_sum_to_prediction(spark, any_data_dir):
    explanations = to_pandas(queries.tip_model_explain(spark, any_data_dir))
    design = build_design_matrix(explanations)
    weights_df = (
        training.TrainingSet(read_labelled_features(spark, any_data_dir))
        .fit()
        .model.weights()
    )
    terms = (
        (design * align_weights(weights_df, design))
        .T.groupby(level=0)
        .sum()
        .T.drop(columns="intercept")
    )
    assert explanations["baseline"].to_numpy() == pytest.approx(
        explanations[PREDICTION].mean()
    )
    for row, expected in zip(
        explanations.itertuples(),
        (terms - terms.mean()).to_dict("records"),
        strict=True,
    ):
        top = {entry["feature"]: entry["attribution"] for entry in row.top_features}
        assert top == pytest.approx({name: expected[name] for name in top}, abs=1e-7)
        assert list(map(abs, top.values())) == pytest.approx(
            sorted(map(abs, expected.values()))[:3:-1], abs=1e-7
        )
        assert row.baseline + sum(
            top.values()
        ) + row.other_attribution == pytest.approx(getattr(row, PREDICTION))


def test_penalized_fit_minimizes_cost_and_yields_sparse_weights(spark, data_dir):
    pdf = read_labelled_pandas(data_dir)
    penalties = Penalties(10, 1)
    design = build_design_matrix(pdf).to_numpy()
    labels = pdf[LABEL].to_numpy()
    weights = align_weights(
        queries.tip_model_penalized_fit(spark, data_dir), build_design_matrix(pdf)
    )
    reference_cost = cost(
        design, labels, coordinate_descent(design, labels, penalties), penalties
    )
    assert cost(design, labels, weights, penalties) <= reference_cost * (1 + 1e-9)
    assert np.mean(weights == 0) > 0.5


def test_fit_minimizes_and_reports_cost_for_each_penalty_type(spark, odd_data_dir):
    pdf = read_labelled_pandas(odd_data_dir)
    training_set = training.TrainingSet(read_labelled_features(spark, odd_data_dir))
    design = build_design_matrix(pdf).to_numpy()
    labels = pdf[LABEL].to_numpy()
    for penalties in (
        Penalties(),
        Penalties(l2=30),
        Penalties(l1=80),
        Penalties(80, 30),
    ):
        fit = training_set.fit(penalties)
        actual_cost = cost(
            design,
            labels,
            align_weights(fit.model.weights(), build_design_matrix(pdf)),
            penalties,
        )
        assert fit.converged and fit.cost == pytest.approx(actual_cost)
        assert actual_cost <= cost(
            design, labels, coordinate_descent(design, labels, penalties), penalties
        ) * (1 + 1e-6)


def test_fit_handles_high_cardinality_categorical_feature(spark):
    column_exprs = [
        "id % 200000 AS pulocationid",
        "1 + id % 3 AS fare_amount",
        "id % 200000 % 11 + id % 3 AS tip_amount",
    ]
    trips_df = (
        spark.range(400_000)
        .selectExpr(*column_exprs)
        .to(create_source_df(spark, "yellow_trips").schema)
    )
    fit = training.TrainingSet(features.build_feature_table(trips_df)).fit()
    assert fit.converged and fit.model.weights().count() == 200_007
    assert (
        fit.model.evaluate(features.build_feature_table(trips_df))
        .first()
        .mean_squared_error
        < 1e-12
    )


def test_fit_reports_non_convergence_at_max_steps(
    spark, odd_data_dir, monkeypatch, caplog
):
    monkeypatch.setattr(regression, "MAX_STEPS", 2)
    assert (
        not training.TrainingSet(read_labelled_features(spark, odd_data_dir))
        .fit()
        .converged
    )
    assert "stopped before it converged" in caplog.text


def test_tuning_beats_mean_baseline_on_validation_set(spark, large_data_dir):
    trials = to_pandas(queries.tip_model_tune(spark, large_data_dir))
    assert (
        list(trials.trial_id) == [1, 2, 3, 4, 5]
        and not trials.duplicated(["l1_reg", "l2_reg"]).any()
    )
    assert (
        trials.l1_reg.between(0, 20).all() and trials.l2_reg.isin([0, 0.1, 1, 10]).all()
    )
    (best,) = trials[trials.is_best].itertuples()
    assert best.validation_mse == trials.validation_mse.min() < 0.7 * best.baseline_mse
    assert best.training_rows + best.validation_rows == len(
        read_labelled_pandas(large_data_dir)
    )


def test_tuning_saves_best_model(spark, odd_data_dir, tmp_path):
    df = read_labelled_features(spark, odd_data_dir)
    _, trials = training.tune(df, str(tmp_path))
    saved_mse = (
        TipModel.load(spark, str(tmp_path))
        .evaluate(training.split_train_validation(df)[1])
        .first()
        .mean_squared_error
    )
    assert saved_mse == pytest.approx(min(trial.validation_mse for trial in trials))


def test_validation_split_excludes_heavily_duplicated_rows(spark):
    df = spark.range(3000).select(least("id", lit(1500)).alias("n"))
    train, validation = (
        to_tuples(split_df) for split_df in training.split_train_validation(df)
    )
    assert (
        len(train) + len(validation) == 3000
        and 550 < len(validation) <= 600
        and not set(train) & set(validation)
    )
    assert sorted(
        to_tuples(training.split_train_validation(df.repartition(7))[1])
    ) == sorted(validation)


def test_fit_handles_constant_labels_missing_features_and_infinities(spark):
    trips = [
        {"fare_amount": fare, "tip_amount": 0.1, "trip_distance": float("inf")}
        for fare in (1.0, 2.0, 7.0)
    ]
    df = features.filter_labelled(
        features.build_feature_table(create_source_df(spark, "yellow_trips", *trips))
    )
    for penalties in (Penalties(), Penalties(1, 1)):
        metrics = to_tuples(training.TrainingSet(df).fit(penalties).model.evaluate(df))
        assert metrics == [pytest.approx((3, 0, 0, None, None))]


def test_exported_model_predictions_match_original(spark, odd_data_dir, tmp_path):
    model = (
        training.TrainingSet(read_labelled_features(spark, odd_data_dir)).fit().model
    )
    weights = {
        (term.feature, term.category): term.weight for term in model.terms.collect()
    }
    means = {
        term.feature: term.mean
        for term in model.terms.collect()
        if term.feature in NUMERIC_FEATURES
    }

    expected = {}
    for request in read_source(spark, odd_data_dir, "tip_requests").collect():
        for position, instance in enumerate(request.instances or [], start=1):
            values = instance.asDict() if instance else {}
            imputed = means | {
                name: values[name]
                for name in NUMERIC_FEATURES
                if values.get(name) is not None
            }
            numeric_terms = [
                weights[name, ""] * value for name, value in imputed.items()
            ]
            category_terms = [
                weights[key]
                for name in CATEGORICAL_FEATURES
                if (key := (name, values.get(name))) in weights
            ]
            expected[request.request_id, position, 3 - len(category_terms)] = weights[
                "intercept", ""
            ] + sum(numeric_terms + category_terms)
    actual = {
        row[:3]: row[3]
        for row in to_tuples(queries.tip_model_export_and_score(spark, odd_data_dir))
    }
    assert actual == pytest.approx(expected) and (3, 1, 2) in actual

    numeric_model = TipModel(model.terms.where("category = ''"))
    assert [
        serving.export(spark, version, str(tmp_path))
        for version in (model, numeric_model)
    ] == [1, 2]
    assert_same_rows(
        serving.load_export(spark, str(tmp_path), 1).terms, to_tuples(model.terms)
    )
    assert_same_rows(
        serving.load_export(spark, str(tmp_path)).terms, to_tuples(numeric_model.terms)
    )


def test_streaming_predictions_match_batch_predictions(spark, any_data_dir):
    expected = [
        (*row, 1)
        for row in to_tuples(queries.tip_model_export_and_score(spark, any_data_dir))
    ]
    assert_same_rows(queries.stream_tip_predictions(spark, any_data_dir), expected)


def test_new_export_scores_later_requests_and_replay_preserves_earlier_predictions(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path)
    models_dir = str(tmp_path / "models")
    requests_dir = str(tmp_path / "requests")
    response_log = BatchLog(spark, harness.output, serving.RESPONSE_SCHEMA)
    for request_id, tip in enumerate([1.5, 4.0], start=1):
        df = features.build_feature_table(
            create_source_df(
                spark, "yellow_trips", {"fare_amount": 9.0, "tip_amount": tip}
            )
        )
        serving.export(spark, training.TrainingSet(df).fit().model, models_dir)
        create_source_df(
            spark, "tip_requests", {"request_id": request_id, "instances": [{}]}
        ).write.parquet(requests_dir, "append")
        requests_df = stream_parquet(spark, requests_dir, SOURCE_TABLES["tip_requests"])
        serving.start_scoring(
            requests_df, models_dir, response_log, harness.run
        ).awaitTermination()
        harness.forget_last_commit()
    assert_same_rows(
        response_log.read().select("request_id", PREDICTION, "model_version"),
        [(1, 1.5, 1), (2, 4.0, 2)],
    )

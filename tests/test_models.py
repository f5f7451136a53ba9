"""Test models and sketches against dense NumPy references, error bounds, and held-out rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from cohortloom.models import kmeans, newton
from cohortloom.models.cox import fit_cox
from cohortloom.models.kmeans import cluster_rows, refine_centres
from cohortloom.models.logistic import fit_logistic
from cohortloom.models.prediction import fit_predictor
from cohortloom.models.raking import rake
from cohortloom.models.random_intercept import fit_random_intercept
from cohortloom.plans.analysis import inference, prediction
from cohortloom.plans.quality.profiles import (
    approx_distinct_profile,
    approx_measure_quantiles,
)
from cohortloom.plans.sleep.nights import approx_subject_oxygen
from cohortloom.plans.surveys.waves import survey_raking_weights
from cohortloom.study import read_identified_visits
from tests.cohort import read_rows
from tests.support import assert_rows_equal

KEY = ["subj_id", "visit_no"]


def read_pandas_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def kept(data_dir, name="clinic_visits", key_cols=KEY):
    pdf = (
        read_pandas_table(data_dir, name).dropna(subset=key_cols).sort_values("src_row")
    )
    return pdf.drop_duplicates(key_cols).sort_values(key_cols)


def read_complete_visits(data_dir):
    visits = kept(data_dir).dropna(subset=["ahi", "age", "bmi"])
    visits = visits[visits.sex.isin(["M", "F"])]
    age = visits.age.mask(visits.age > 89, 90)
    return visits.assign(intercept=1, age=age, male=visits.sex == "M")


def auc(scores, labels):
    positive = scores[labels == 1].to_numpy()
    negative = scores[labels == 0].to_numpy()
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def has_rank_near(values, estimate, quantile, tol):
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    return (
        min_rank <= max_rank
        and min_rank - tol <= quantile * len(values) <= max_rank + tol
    )


def test_logistic_fit_solves_likelihood_equations(spark, sample_dir):
    visits = read_complete_visits(sample_dir)
    subjects = visits[visits.hypertension_ynd.isin(["Y", "N"])].drop_duplicates(
        "subj_id"
    )
    subjects = subjects.assign(
        ahi_5_to_15=subjects.ahi.between(5, 15, inclusive="left"),
        ahi_15_up=subjects.ahi >= 15,
    )
    fit = inference.apnea_hypertension_odds(spark, sample_dir).toPandas()
    design = subjects[fit.term].to_numpy(float)
    probs = 1 / (1 + np.exp(-design @ fit.coefficient))
    covariance = np.linalg.inv(design.T * (probs * (1 - probs)) @ design)
    newton_step = covariance @ design.T @ ((subjects.hypertension_ynd == "Y") - probs)
    assert len(fit) == 6 and set(fit.n) == {len(subjects)}
    assert np.abs(newton_step).max() < 1e-10
    np.testing.assert_allclose(fit.std_error, np.sqrt(np.diag(covariance)), rtol=1e-7)
    np.testing.assert_allclose(fit.odds_ratio, np.exp(fit.coefficient))


@pytest.mark.parametrize(
    "rows",
    [
        [(False, 1, 0), (False, 2, 1), (True, 3, 0), (True, 4, 1)],
        [(False, 1, 0), (True, 1, 0), (False, 2, 0), (True, 2, 0), (True, 3, 1)],
        [(False, 1, 2), (True, 1, 2), (False, 2, 4), (True, 2, 4)],
        [(False, 1, 5), (True, 1, 5), (False, 2, 5), (True, 2, 5)],
    ],
    ids=["separable", "separable in part", "collinear", "constant"],
)
def test_logistic_returns_no_estimates_without_unique_finite_solution(table, rows):
    fit = fit_logistic(
        table("y boolean, a int, b int", *rows).coalesce(1), "y", ["a", "b"]
    )
    assert fit == (len(rows), None, None)


@pytest.mark.parametrize("cohort", ["small_dir", "odd_dir"])
def test_mixed_model_maximizes_full_likelihood(spark, request, cohort):
    data_dir = request.getfixturevalue(cohort)
    visits = read_complete_visits(data_dir).query("ahi >= 0")
    fit = inference.apnea_progression_model(spark, data_dir).toPandas()
    design = visits[fit.term[:4]].to_numpy(float)
    response = np.log1p(visits.ahi.to_numpy())
    same_subject = visits.subj_id.to_numpy()[:, None] == visits.subj_id.to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(same_subject.astype(float))

    def compute_deviance(params):
        variances = params[4] * eigenvalues + params[5]
        residuals = (response - design @ params[:4]) @ eigenvectors
        return (np.log(variances) + residuals**2 / variances).sum()

    estimates = fit.estimate.to_numpy()
    assert (fit.n_visits[0], fit.n_subjects[0]) == (
        len(visits),
        visits.subj_id.nunique(),
    )
    for perturbed in estimates + 1e-5 * np.vstack([np.eye(6), -np.eye(6)]):
        assert perturbed[4] < 0 or compute_deviance(perturbed) > compute_deviance(
            estimates
        )


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 1, 2), (2, 2, 1), (3, 4, 5), (4, 3, 3)],
        [(1, 7, 2), (1, 7, 1), (2, 7, 5), (2, 7, 3)],
        [(1, 1, 3), (1, 2, 5), (2, 3, 7), (2, 4, 9)],
        [(1, 1, 3), (1, 2, 5), (2, 1, 8), (2, 4, 14), (3, 1, 0), (3, 2, 2)],
    ],
    ids=["no repeats", "constant term", "exact fit", "exact within subjects"],
)
def test_mixed_model_returns_no_estimates_without_unique_solution(table, rows):
    fit = fit_random_intercept(table("s int, x int, y int", *rows), "y", ["x"], "s")
    assert (fit.n_rows, fit.coefficients, fit.group_variance) == (len(rows), None, None)


def test_raking_weights_match_iterative_proportional_fitting(spark, sample_dir):
    subjects = kept(sample_dir, "mailed_surveys", ["subj_id"]).dropna(subset="q23_s1")
    subjects = subjects[subjects.q23a_s1.isin([1, 2])]
    factors = [
        subjects.q23a_s1,
        np.digitize(subjects.q23_s1, [45, 60]),
        subjects.q21_s1 == 1,
    ]
    answers = subjects[["q18_s3", "q37a_s3", "q37b_s3", "q38a_s3", "q38b_s3", "q39_s3"]]
    weights = answers.notna().any(axis=1).astype(float)
    for factor in factors * 40:
        weights /= weights.groupby(factor).transform("mean")
    expected = [
        (int(subj), weight) for subj, weight in zip(subjects.subj_id, weights) if weight
    ]
    assert_rows_equal(survey_raking_weights(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("respondents", "silent", "weights"),
    [
        (["ax", "by"], ["ay", "bx", "ax"], [3.0, 2.0]),
        (["ax", "ay"], ["bx"], [None] * 2),
        (["ax", "by"], ["ay"], [None] * 2),
        (["ax", "ay", "by"], ["bx"], [None] * 3),
        (["ax", "ay", "by"], ["bx"] * 5, [None] * 3),
    ],
    ids=[
        "possible",
        "empty level",
        "margins disagree",
        "needs a zero",
        "needs a negative",
    ],
)
def test_raking_with_empty_cells(table, respondents, silent, weights):
    rows = [(*cell, True) for cell in respondents] + [(*cell, False) for cell in silent]
    raked_df = rake(
        table("f string, g string, responded boolean", *rows), ["f", "g"], "responded"
    )
    assert_rows_equal(raked_df, [(*row, weight) for row, weight in zip(rows, weights)])


def assert_good_clusters(pdf, feature_cols):
    points = pdf[list(feature_cols)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_distances(labels):
        centres = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centres, axis=2)

    def compute_reference_cost(seed):
        initial_centres = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = np.linalg.norm(points[:, None] - initial_centres, axis=2).argmin(
            axis=1
        )
        while ((nearest := compute_distances(labels).argmin(axis=1)) != labels).any():
            labels = nearest
        return (compute_distances(labels).min(axis=1) ** 2).sum()

    cluster_ids = pdf.cluster_id.to_numpy()
    first_col_means = pdf.groupby("cluster_id")[feature_cols[0]].mean()
    assert (
        list(first_col_means.index) == [0, 1, 2, 3]
        and first_col_means.is_monotonic_increasing
    )
    assigned_distances = compute_distances(cluster_ids)[
        np.arange(len(cluster_ids)), cluster_ids
    ]
    np.testing.assert_allclose(pdf.distance, assigned_distances, rtol=1e-9, atol=1e-9)
    assert (compute_distances(cluster_ids).argmin(axis=1) == cluster_ids).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 1.03 * min(
        map(compute_reference_cost, range(10))
    )


@pytest.mark.parametrize("cohort", ["sample_dir", "odd_dir"])
def test_sleep_phenotype_cluster_cost_is_near_best_reference_run(
    spark, request, cohort
):
    data_dir = request.getfixturevalue(cohort)
    nights = kept(data_dir).dropna(subset=list(inference.PHENOTYPE_MEASURES))
    clusters = inference.sleep_phenotype_clusters(spark, data_dir).toPandas()
    assert len(clusters) == len(nights)
    assert_good_clusters(nights.merge(clusters, on=KEY), inference.PHENOTYPE_MEASURES)


def test_clustering_large_input_is_independent_of_partitioning(table):
    points = np.random.default_rng(0).gamma(2, size=(15_000, 2))
    points[0] = 900
    df = table(
        "n int, x double, y double", *((n, *point) for n, point in enumerate(points))
    )
    clusters_df = cluster_rows(df, ["n"], ["x", "y"], 4)
    assert_good_clusters(clusters_df.join(df, "n").toPandas(), ["x", "y"])
    assert_rows_equal(
        cluster_rows(df.repartition(3), ["n"], ["x", "y"], 4), clusters_df.collect()
    )


def test_empty_cluster_is_reinitialized(table):
    points_df = table("z double, copies int", (0.0, 1), (1.0, 1), (10.0, 1))
    result = refine_centres(points_df, ["z"], {0: np.array([[3.0], [500.0]])})[0]
    assert (result.means.tolist(), result.cost) == ([[0.5], [10.0]], 0.5)


def test_solvers_raise_on_non_convergence(table, monkeypatch):
    df = table(
        "n int, y boolean, x double", *((n, n % 3 == 0, n**0.5) for n in range(20))
    )
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(newton.ConvergenceError, match="k-means"):
        cluster_rows(df, ["n"], ["x"], 2)
    monkeypatch.setattr(newton, "_MAX_EVALUATIONS", 1)
    with pytest.raises(newton.ConvergenceError, match="Newton"):
        fit_logistic(df, "y", ["x"])
    low_noise_rows = [
        (s, x, 1_000.0 * s * s + 0.01 * (s * x % 3)) for s in range(5) for x in range(3)
    ]
    with pytest.raises(newton.ConvergenceError, match="variances"):
        fit_random_intercept(
            table("s int, x int, y double", *low_noise_rows), "y", ["x"], "s"
        )


def test_cox_fit_solves_partial_likelihood_equations(spark, sample_dir):
    fits = inference.incident_hazard_ratios(spark, sample_dir).toPandas()
    assert len(fits) == 20
    for diagnosis, fit in fits.groupby("diagnosis"):
        visits = kept(sample_dir).dropna(subset="study_date").set_index("subj_id")
        visits = visits.assign(said=visits[f"{diagnosis}_ynd"]).query(
            "said in ['Y', 'N']"
        )
        onset_dates = visits[visits.said == "Y"].groupby("subj_id").study_date.first()
        end_dates = onset_dates.combine_first(
            visits.groupby("subj_id").study_date.last()
        )
        baseline = visits[~visits.index.duplicated()].dropna(
            subset=["ahi", "age", "bmi"]
        )
        baseline = baseline.assign(
            days=(
                pd.to_datetime(end_dates) - pd.to_datetime(baseline.study_date)
            ).dt.days,
            event=baseline.index.isin(onset_dates.index),
            age=baseline.age.mask(baseline.age > 89, 90),
            male=baseline.sex == "M",
            ahi_5_to_15=baseline.ahi.between(5, 15, inclusive="left"),
            ahi_15_up=baseline.ahi >= 15,
        ).query("days > 0 and sex in ['M', 'F']")
        assert set(zip(fit.n_subjects, fit.n_events)) == {
            (len(baseline), baseline.event.sum())
        }
        design = baseline[fit.term].to_numpy(float)
        days = baseline.days.to_numpy()
        if fit.coefficient.isna().all():
            assert (np.ptp(design[baseline.event], axis=0) == 0).any()
            continue
        score, information = np.zeros(5), np.zeros((5, 5))
        for event_idx in np.flatnonzero(baseline.event):
            at_risk = design[days >= days[event_idx]]
            hazards = np.exp(at_risk @ fit.coefficient.to_numpy())
            score += design[event_idx] - np.average(at_risk, axis=0, weights=hazards)
            information += np.cov(at_risk.T, aweights=hazards, ddof=0)
        assert np.abs(np.linalg.solve(information, score)).max() < 1e-9
        np.testing.assert_allclose(
            fit.std_error**2, np.diag(np.linalg.inv(information)), rtol=1e-6
        )
        np.testing.assert_allclose(fit.hazard_ratio, np.exp(fit.coefficient))


@pytest.mark.parametrize(
    ("rows", "hazard_ratio"),
    [
        ([(5, True, 1), (5, False, 1), (5, True, 0), *[(7, False, 0)] * 5], 3),
        ([(1, True, 1), (2, True, 0), (3, False, 0)], None),
        ([(1, True, 900), (2, True, 2), (3, True, 1), (4, False, 0)], None),
        ([(1, True, 1), (2, False, 1)], None),
        ([(1, False, 1), (2, False, 0)], None),
    ],
    ids=["tied events", "separable", "in perfect order", "constant", "no events"],
)
def test_hazard_ratios_match_hand_computed_values(table, rows, hazard_ratio):
    fit = fit_cox(table("d int, e boolean, x int", *rows).coalesce(1), "d", "e", ["x"])
    actual = None if fit.coefficients is None else np.exp(fit.coefficients[0])
    assert actual == pytest.approx(hazard_ratio)


def test_fewer_distinct_points_than_clusters(table):
    df = table(
        "n int, x double, flat double", (1, 9.0, 0.1), (2, 2.0, 0.1), (3, 9.0, 0.1)
    )
    assert_rows_equal(
        cluster_rows(df, ["n"], ["x", "flat"], 4),
        [(1, 1, 0.0), (2, 0, 0.0), (3, 1, 0.0)],
    )


def test_screening_model_outperforms_bmi_on_test_split(spark, sample_dir, tmp_path):
    scores = prediction.apnea_screening_model(spark, sample_dir, tmp_path)
    scored = kept(sample_dir).merge(scores.toPandas(), on=KEY, how="left")
    assert scored.risk.between(0, 1).all()
    test_set = scored[scored.split == "test"].dropna(subset=["label", "bmi"])
    assert len(test_set) >= 500
    assert (
        auc(test_set.risk, test_set.label) >= auc(test_set.bmi, test_set.label) + 0.03
    )
    assert test_set.risk.mean() == pytest.approx(test_set.label.mean(), abs=0.06)

    report = dict(spark.read.parquet(str(tmp_path / "test_quality")).collect())
    assert report["auc_risk"] == pytest.approx(auc(test_set.risk, test_set.label))
    assert report["auc_bmi"] == pytest.approx(auc(test_set.bmi, test_set.label))
    saved_model = PipelineModel.load(str(tmp_path / "model"))
    rescored = saved_model.transform(read_identified_visits(spark, sample_dir))
    assert_rows_equal(
        rescored.select(*KEY, "prediction"), scores.select(*KEY, "risk").collect()
    )


@pytest.mark.parametrize("cohort", ["small_dir", "sample_dir"])
def test_imputation_outperforms_mean_baseline_on_test_split(spark, request, cohort):
    data_dir = request.getfixturevalue(cohort)
    imputed = prediction.impute_missing_bmi(spark, data_dir).toPandas()
    visits = kept(data_dir).merge(imputed, on=KEY, how="left")
    assert np.isfinite(visits.predicted_bmi).all()
    assert visits.imputed.equals(visits.bmi.isna())
    assert visits.filled_bmi.equals(visits.bmi.fillna(visits.predicted_bmi))
    train_set = visits[visits.split == "train"]
    test_set = visits[visits.split == "test"]
    mae = (test_set.predicted_bmi - test_set.bmi).abs().mean()
    assert mae <= 0.6 * (train_set.bmi.mean() - test_set.bmi).abs().mean()


@pytest.mark.parametrize(
    ("job", "label", "predicted"),
    [
        (prediction.apnea_screening_model, "ahi", "risk"),
        (prediction.impute_missing_bmi, "bmi", "predicted_bmi"),
    ],
)
def test_later_labels_do_not_leak_into_predictions(
    spark, odd_dir, tables, job, label, predicted
):
    altered = [
        row if (row["vst_year"] or 2012) < 2012 else {**row, label: 77.0}
        for row in read_rows(odd_dir, "clinic_visits")
    ]
    expected = job(spark, odd_dir).select(*KEY, predicted).collect()
    assert all(np.isfinite(row[predicted]) for row in expected)
    assert_rows_equal(
        job(spark, tables(clinic_visits=altered)).select(*KEY, predicted), expected
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(None, 1.0)], 0.5),
        ([(1, 1.0), (1, 2.0)], 1.0),
        ([(0, None), (0, None), (1, None)], 1 / 3),
    ],
    ids=["no label", "one label", "no measure"],
)
def test_prediction_is_constant_for_degenerate_training_data(table, rows, expected):
    df = table("y int, x double", *rows)
    model = fit_predictor(df, "y", {"x": "x"}, "binomial", prior=0.5)
    assert_rows_equal(
        model.transform(df).select("prediction"), [(expected,)] * len(rows)
    )


@pytest.mark.parametrize("cohort", ["sample_dir", "odd_dir"])
class TestSketches:
    @pytest.fixture
    def data_dir(self, request, cohort):
        return request.getfixturevalue(cohort)

    def test_measure_quantiles(self, spark, data_dir):
        visits = (
            read_pandas_table(data_dir, "clinic_visits")
            .sort_values("src_row")
            .drop_duplicates(KEY)
        )
        actual = approx_measure_quantiles(spark, data_dir).collect()
        assert len(actual) == 15 * 7
        for variable, pct, n, estimate in actual:
            values = visits[variable].dropna()
            assert n == len(values)
            assert has_rank_near(values, estimate, pct / 100, 0.001 * n + 1)

    def test_distinct_counts(self, spark, data_dir):
        actual = approx_distinct_profile(spark, data_dir).toPandas()
        assert actual.table_name.nunique() == 4
        for name, profile in actual.set_index("column_name").groupby("table_name"):
            pdf = read_pandas_table(data_dir, name)
            assert profile.n_values.to_dict() == pdf.count().to_dict()
            expected = pytest.approx(pdf.nunique().to_dict(), rel=0.05, abs=3)
            assert profile.approx_distinct.to_dict() == expected

    def test_subject_oxygen(self, spark, data_dir):
        epochs = read_pandas_table(data_dir, "sleep_epochs").drop_duplicates()
        readings = epochs.query(
            "0 < spo2 <= 100 and stage in ['N1', 'N2', 'N3', 'N4', 'R']"
        )
        actual = approx_subject_oxygen(spark, data_dir).collect()
        assert len(actual) == readings.subj_id.nunique()
        for subject, n_nights, n, p05, p50 in actual:
            subject_readings = readings[readings.subj_id == subject]
            assert (n_nights, n) == (
                subject_readings.visit_no.nunique(),
                len(subject_readings),
            )
            assert has_rank_near(subject_readings.spo2, p05, 0.05, 0.01 * n + 1)
            assert has_rank_near(subject_readings.spo2, p50, 0.5, 0.01 * n + 1)

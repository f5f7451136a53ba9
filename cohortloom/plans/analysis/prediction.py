"""Predictive models for unmeasured values, trained on earlier years and tested on later years."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from cohortloom.models.prediction import PREDICTION, area_under_roc, fit_predictor
from cohortloom.operators.reshape import to_long
from cohortloom.sources.storage import prepare_output_path
from cohortloom.sources.tables import store_table
from cohortloom.sources.workspace import materialize, resolve_output_dir
from cohortloom.study import MODERATE_AHI, VISIT_KEY, read_identified_visits

FIRST_TEST_YEAR = 2012


def _null_if_out_of_range_sql(name: str, low: float, high: float) -> str:
    """Build SQL that nulls out-of-range values, which are treated as data entry errors."""
    return f"if({name} >= {low} AND {name} <= {high}, {name}, NULL)"


def _girth(body_part: str, low: float, high: float) -> str:
    """Build SQL that averages two girth measurements, ignoring out-of-range values."""
    first, second = (
        _null_if_out_of_range_sql(f"{body_part}_girth{i}", low, high) for i in (1, 2)
    )
    return f"coalesce(({first} + {second}) / 2, {first}, {second})"


BODY_SHAPE_FEATURES = {
    "age": _null_if_out_of_range_sql("age", 1, 120),
    "male": "CASE sex WHEN 'M' THEN 1 WHEN 'F' THEN 0 END",
    "hip": _girth("hip", 40, 250),
    "neck": _girth("neck", 15, 80),
    "waist": _girth("waist", 30, 250),
}
DAYTIME_FEATURES = {
    **BODY_SHAPE_FEATURES,
    "bmi": _null_if_out_of_range_sql("bmi", 10, 100),
    "pressure": _null_if_out_of_range_sql("sbp_mean", 60, 260),
    "snoring": _null_if_out_of_range_sql("snore_freq", 1, 5),
    "sleepy": "CASE sleepiness WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END",
}
# Fallback predictions when there is no training data: even odds and the upper limit of normal BMI.
PRIOR_RISK = 0.5
PRIOR_BMI = 25.0


def _assign_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = when(col("vst_year") < FIRST_TEST_YEAR, "train").otherwise("test")
    return read_identified_visits(spark, data_dir).withColumn("split", split)


def _evaluate_test_auc(scored_df: DataFrame) -> DataFrame:
    """Compute AUC (risk and BMI alone) and calibration on labelled test visits that have a BMI."""
    test_df = scored_df.filter(
        "split = 'test' AND label IS NOT NULL AND bmi IS NOT NULL"
    )
    scores = to_long(test_df, ["label"], "predictor", "score", ["risk", "bmi"])
    auc_metrics = area_under_roc(scores, "predictor", "score", "label").select(
        concat(lit("auc_"), "predictor").alias("measure"), col("auc").alias("value")
    )
    calibration_metrics = test_df.selectExpr(
        "count(*) AS n_visits",
        "avg(label) AS share_positive",
        "avg(risk) AS mean_risk",
        "avg(pow(risk - label, 2)) AS brier_score",
    )
    return auc_metrics.union(to_long(calibration_metrics, [], "measure", "value"))


def apnea_screening_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every visit's risk of moderate or worse sleep apnea from daytime measures alone.

    The fitted pipeline is saved as ``model`` and reloaded for scoring, so the scores match what
    downstream users get. Evaluation metrics are written alongside it as ``test_quality``.
    """
    output_dir = resolve_output_dir(spark, output, "apnea-screening")
    label = (col("ahi") >= MODERATE_AHI).cast("int")
    visits = _assign_train_test_split(spark, data_dir).withColumn("label", label)
    train_df = visits.filter("split = 'train'")
    model = fit_predictor(train_df, "label", DAYTIME_FEATURES, "binomial", PRIOR_RISK)
    model_path = prepare_output_path(spark, output_dir, "model")
    model.save(model_path)

    scored_df = PipelineModel.load(model_path).transform(visits)
    risk = col(PREDICTION).alias("risk")
    scored_df = materialize(scored_df.select(*VISIT_KEY, "split", "label", risk, "bmi"))
    store_table(_evaluate_test_auc(scored_df), output_dir, "test_quality")
    return scored_df.drop("bmi")


def impute_missing_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing BMI from girths, age and sex, and flag the imputed rows.

    Analyses that adjust for BMI would otherwise drop these visits. Recorded values are never
    changed.
    """
    visits = _assign_train_test_split(spark, data_dir)
    model = fit_predictor(
        visits.filter("split = 'train'"),
        "bmi",
        BODY_SHAPE_FEATURES,
        "gaussian",
        PRIOR_BMI,
    )
    return model.transform(visits).select(
        *VISIT_KEY,
        "split",
        col("bmi").isNull().alias("imputed"),
        col(PREDICTION).alias("predicted_bmi"),
        coalesce("bmi", PREDICTION).alias("filled_bmi"),
    )

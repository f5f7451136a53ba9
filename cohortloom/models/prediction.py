"""Spark ML prediction pipelines that handle missing feature values."""

from collections.abc import Mapping
from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from cohortloom.functions.names import quoted
from cohortloom.models.scaling import number
from cohortloom.operators.sequences import OrderedGroups
from cohortloom.sources.workspace import cached, materialize

PREDICTION = "prediction"
# A small ridge penalty stabilizes the fit for collinear terms and rarely missing features.
_REG_PARAM = 1e-3


def fit_predictor(
    train_df: DataFrame,
    label: str,
    features: Mapping[str, str],
    family: Literal["gaussian", "binomial"],
    prior: float,
) -> PipelineModel:
    """Fit a generalized linear model that adds a non-null ``prediction`` column.

    ``features`` maps names to SQL expressions over the raw columns. Missing values are imputed
    with the mean in ``train_df`` and flagged by an indicator term. Preprocessing is part of the
    pipeline, so a saved model can score raw rows. If the features or label do not vary, the model
    predicts the mean label, or ``prior`` if there are no labelled rows.
    """
    inputs = {name: f"double({sql})" for name, sql in features.items()}
    target = f"double({quoted(label)})"
    labelled_df = train_df.filter(f"{target} IS NOT NULL")
    stats_template = "struct(count({0}), avg({0}), stddev_pop({0}))"
    stats_exprs = map(stats_template.format, (target, *inputs.values()))
    (n_examples, mean_label, label_stddev), *feature_stats = labelled_df.selectExpr(
        *stats_exprs
    ).first()

    terms = {}
    for (name, sql), (n_present, mean, stddev) in zip(inputs.items(), feature_stats):
        if stddev:
            terms[f"_{name}_score"] = (
                f"coalesce(({sql} - {number(mean)}) / {number(stddev)}, 0)"
            )
        if 0 < n_present < n_examples:
            terms[f"_{name}_missing"] = f"if({sql} IS NULL, 1D, 0D)"
    if not (terms and label_stddev):
        constant = number(prior if mean_label is None else mean_label)
        return PipelineModel(
            [SQLTransformer(statement=_add_columns_sql({PREDICTION: constant}))]
        )

    preprocessor = SQLTransformer(statement=_add_columns_sql(terms))
    assembler = VectorAssembler(inputCols=list(terms), outputCol="_terms")
    regression = GeneralizedLinearRegression(
        family=family,
        featuresCol="_terms",
        labelCol="_label",
        regParam=_REG_PARAM,
        tol=1e-3,
    )
    prepared_df = assembler.transform(preprocessor.transform(labelled_df))
    with cached(
        materialize(prepared_df.selectExpr(f"{target} AS _label", "_terms"))
    ) as cached_df:
        return PipelineModel([preprocessor, assembler, regression.fit(cached_df)])


def _add_columns_sql(columns: Mapping[str, str]) -> str:
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return f"SELECT *, {select_list} FROM __THIS__"


def area_under_roc(df: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Compute the row count ``n`` and exact ``auc`` of ``score`` for the 0/1 ``label`` per ``group``.

    AUC is the probability that a positive row scores above a negative one, with ties counting half.
    """
    label_counts = (
        df.dropna(subset=[score, label])
        .groupBy(group, score)
        .agg(
            count_if(col(label) == 1).alias("positives"),
            count_if(col(label) == 0).alias("negatives"),
        )
    )
    ranked = OrderedGroups.by_value(label_counts, [group], score)
    concordant_pairs = col("positives") * (
        col("negatives_so_far") - col("negatives") / 2
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        ranked.with_running_sum(col("negatives"), "negatives_so_far")
        .groupBy(group)
        .agg(
            (F.sum("positives") + F.sum("negatives")).alias("n"),
            try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
        )
    )

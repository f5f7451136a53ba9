"""Single-scan column profiling: summary statistics, frequencies, fill counts and sketches."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    inline_outer,
    least,
    lit,
    posexplode,
    posexplode_outer,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from cohortloom.functions.names import (
    array_of,
    quoted,
    string_array_literal,
    text_literal,
)
from cohortloom.functions.numbers import parse_number, percent, to_plain_string
from cohortloom.operators.columns import LABEL, columns_by_type
from cohortloom.operators.reshape import numbers_to_long, to_long
from cohortloom.operators.sequences import OrderedGroups

# HyperLogLog sketches use 2^14 buckets, for a standard error of 0.8%.
SKETCH_BITS = 14


def _aggregate_per_column(
    df: DataFrame, cols: Sequence[str], name_col: str, **aggregates: str
) -> DataFrame:
    """Return one row of SQL ``aggregates`` per column, substituting the column for ``{0}``."""
    agg_sql = ", ".join(f"{sql} AS {alias}" for alias, sql in aggregates.items())
    structs_sql = ", ".join(
        f"struct({text_literal(name)} AS {name_col}, {agg_sql.format(quoted(name))})"
        for name in cols
    )
    return df.selectExpr(f"array({structs_sql}) AS profiles").select(
        inline_outer("profiles")
    )


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute n, mean, sample std_dev, minimum and maximum per ``variable``, ignoring nulls."""
    return _aggregate_per_column(
        df,
        cols,
        "variable",
        n="count({0})",
        mean="avg(double({0}))",
        std_dev="stddev_samp({0})",
        minimum="double(min({0}))",
        maximum="double(max({0}))",
    )


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``n`` and ``estimate`` per ``variable`` and ``pct``, within ``n / accuracy`` ranks."""
    probabilities = ", ".join(f"{pct:d} / 100" for pct in percentiles)
    estimates_sql = (
        f"percentile_approx(double({{0}}), array({probabilities}), {accuracy:d})"
    )
    stats = _aggregate_per_column(
        df, cols, "variable", n="count({0})", estimates=estimates_sql
    )
    return stats.select(
        "*", posexplode(lit(list(percentiles))).alias("place", "pct")
    ).select("variable", "pct", "n", get("estimates", "place").alias("estimate"))


def approx_distinct(df: DataFrame) -> DataFrame:
    """Return the exact non-null count ``n_values`` and ``approx_distinct`` per ``column_name``."""
    sketch_sql = (
        f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_BITS})"
    )
    estimate_sql = f"hll_sketch_estimate({sketch_sql})"
    return _aggregate_per_column(
        df,
        df.columns,
        "column_name",
        n_values="count({0})",
        approx_distinct=estimate_sql,
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count rows (``n``) per ``variable`` and ``value``, with values as plain strings or null.

    Values are counted in their native type, so only distinct values are converted to strings.
    Columns of each type are scanned separately, which costs nothing extra in a columnar format.
    """
    counts_by_type = [
        df.select(array_of(group).alias("cells"))
        .select(posexplode_outer("cells").alias("place", "value"))
        .groupBy("place", "value")
        .agg(count("*").alias("n"))
        .select(
            string_array_literal(group)[col("place")].alias("variable"),
            to_plain_string(col("value"), data_type).alias("value"),
            "n",
        )
        for data_type, group in columns_by_type(df, cols).items()
    ]
    return reduce(DataFrame.union, counts_by_type)


def frequency_table(
    df: DataFrame, cols: Sequence[str], recoded: bool = False
) -> DataFrame:
    """Return ``n``, ``pct`` and running totals in value order per ``variable`` and ``label``.

    Nulls are counted in a separate row and excluded from the percentages and running totals.
    Columns that were ``recoded`` to a fixed list of labels skip the distributed running sum.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    counts = (
        to_long(df, [], "variable", "label", cols)
        .groupBy("variable", "label")
        .agg(count("*").alias("n"))
    )
    label = to_plain_string(col("label"), counts.schema["label"].dataType)
    numeric_label = when(~col("variable").isin(string_cols), parse_number(label))
    counts = counts.withColumns({"label": label, "number": numeric_label})

    has_label = col("label").isNotNull()
    non_null_n = when(has_label, col("n"))
    window = Window.partitionBy("variable")
    if recoded:
        cum_n = F.sum(non_null_n).over(window.orderBy("number", "label"))
        totals = counts.withColumns(
            {"cum_n": cum_n, "total": F.sum(non_null_n).over(window)}
        )
    else:
        ordered = OrderedGroups.by_value(counts, ["variable"], "number", "label")
        totals = ordered.with_running_sum(non_null_n, "cum_n", total="total")
    return totals.select(
        "variable",
        "label",
        "n",
        when(has_label, percent(col("n"), col("total"))).alias("pct"),
        when(has_label, col("cum_n")).alias("cum_n"),
        when(has_label, percent(col("cum_n"), col("total"))).alias("cum_pct"),
    )


def histograms(
    df: DataFrame, cols: Sequence[str], by: Sequence[str], bins: int
) -> DataFrame:
    """Compute a histogram per column and ``by`` group, with equal-width bins over the global range.

    Returns the non-empty bins of each ``variable``: 1-based ``bin_no``, ``bin_from``, ``bin_to``
    and ``n``. Only the last bin includes its upper bound.
    """
    long_df = numbers_to_long(df, by, cols).filter("value IS NOT NULL")
    ranges = long_df.groupBy("variable").agg(
        F.min("value").alias("low"),
        ((F.max("value") - F.min("value")) / bins).alias("width"),
    )
    bin_index = floor(try_divide(col("value") - col("low"), "width"))
    bin_no = least(coalesce(bin_index, lit(0)) + 1, lit(bins)).cast("int")
    # Safe to broadcast: one row per selected column, regardless of input size.
    return (
        long_df.join(broadcast(ranges), "variable")
        .groupBy("variable", *by, "low", "width", bin_no.alias("bin_no"))
        .agg(
            expr("low + (bin_no - 1) * width AS bin_from"),
            expr("low + bin_no * width AS bin_to"),
            count("*").alias("n"),
        )
        .drop("low", "width")
    )


def describe_dataset(
    df: DataFrame, labels: Mapping[str, str | None] | None = None
) -> DataFrame:
    """Return each column's position, type, label and ``n_filled``, plus the table's ``n_rows``.

    ``n_filled`` counts values that are neither null nor empty strings. Labels come from
    ``labels``, falling back to the column metadata.
    """
    fields = df.schema.fields
    labels = labels or {}
    counts_sql = ", ".join(
        (
            f"count_if({quoted(field.name)} <> '')"
            if isinstance(field.dataType, StringType)
            else f"count({quoted(field.name)})"
        )
        for field in fields
    )
    fill_counts = df.selectExpr("count(*) AS n_rows", f"array({counts_sql}) AS filled")
    metadata = {
        "column_name": [field.name for field in fields],
        "data_type": [field.dataType.simpleString() for field in fields],
        "label": [
            labels.get(field.name, field.metadata.get(LABEL)) for field in fields
        ],
    }
    pos = col("place")
    return (
        fill_counts.select(
            "n_rows", posexplode_outer("filled").alias("place", "n_filled")
        )
        .withColumns(
            {
                name: string_array_literal(values)[pos]
                for name, values in metadata.items()
            }
        )
        .withColumn("column_no", pos + 1)
        .select("column_name", "column_no", "data_type", "label", "n_rows", "n_filled")
    )

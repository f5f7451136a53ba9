"""Codebook operators: map codes to labels and validate values against declared types."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import DoubleType, NumericType, StructField

from cohortloom.functions.clock import is_hhmm
from cohortloom.functions.names import quoted, string_array_literal
from cohortloom.functions.numbers import is_whole, parse_number, to_plain_string
from cohortloom.functions.recode import first_match
from cohortloom.operators.columns import column_as_text
from cohortloom.operators.profile import value_counts
from cohortloom.operators.reshape import to_long
from cohortloom.sources.tables import create_literal_table

_INTEGER_TYPES = ("integer", "identifier")
# The marker that statistical packages write for a missing number.
_MISSING_NUMBER = "NA"


@dataclass(frozen=True)
class Variable:
    """The codebook declaration for one column."""

    var_type: str | None
    display_name: str | None = None
    labels: Mapping[str | None, str | None] = field(default_factory=dict)

    @property
    def coded(self) -> bool:
        """Whether the column holds codes, even if its code list is missing."""
        return self.var_type == "choices"


Declarations = Mapping[str, Variable]


def collect_declarations(
    codebook: DataFrame, names: Iterable[str]
) -> dict[str, Variable]:
    """Collect the ``codebook`` entries for the named columns.

    The codebook has one row per ``var_id``, with ``var_type``, ``display_name`` and ``choices``,
    an array of ``(code, label)``. Only one entry per name is collected, regardless of codebook
    size. A duplicate code keeps its first label.
    """
    entries_df = codebook.filter(
        array_contains(string_array_literal(sorted(set(names))), col("var_id"))
    )
    declarations = {}
    for entry in entries_df.select(
        "var_id", "var_type", "display_name", "choices"
    ).collect():
        labels: dict[str | None, str | None] = {}
        for choice in entry.choices or ():
            labels.setdefault(*(choice or (None, None)))
        declarations[entry.var_id] = Variable(
            entry.var_type, entry.display_name, labels
        )
    return declarations


def _coded_columns(df: DataFrame, declarations: Declarations) -> list[str]:
    return [
        name for name in df.columns if name in declarations and declarations[name].coded
    ]


def _code_lists(df: DataFrame, declarations: Declarations) -> DataFrame:
    """Build a lookup table of the codes declared for ``df``. Spark broadcasts it if it is small."""
    rows = [
        (name, code, label, True)
        for name in df.columns
        if name in declarations
        for code, label in declarations[name].labels.items()
    ]
    schema = "variable string, code string, label string, listed boolean"
    return create_literal_table(df.sparkSession, rows, schema)


def decode_choices(
    df: DataFrame, ids: Sequence[str], declarations: Declarations
) -> DataFrame:
    """Unpivot the coded columns and look up their labels, skipping null and empty values.

    Returns ``ids``, ``variable``, the value as a string in ``code``, its ``label``, and whether
    the code is ``listed``. Codes must match exactly. ``df`` may be a streaming DataFrame.
    """
    long_df = to_long(df, ids, "variable", "code", _coded_columns(df, declarations))
    long_df = long_df.withColumn("code", column_as_text(long_df, "code")).filter(
        col("code") != ""
    )
    return long_df.join(
        _code_lists(df, declarations), ["variable", "code"], "left"
    ).select(
        *ids, "variable", "code", "label", col("listed").isNotNull().alias("listed")
    )


def code_usage(df: DataFrame, declarations: Declarations) -> DataFrame:
    """Return ``label``, ``listed`` and ``n`` per ``variable`` and declared or observed ``code``."""
    usage_df = _code_lists(df, declarations).withColumn("n", lit(0))
    if coded_columns := _coded_columns(df, declarations):
        observed_df = (
            value_counts(df, coded_columns)
            .withColumnRenamed("value", "code")
            .filter("code <> ''")
        )
        usage_df = usage_df.unionByName(observed_df, allowMissingColumns=True)
    return usage_df.groupBy("variable", "code").agg(
        F.max("label").alias("label"),
        (count("listed") > 0).alias("listed"),
        F.sum("n").alias("n"),
    )


def conforms(
    text: Column,
    var_type: Column,
    codes: Column,
    is_time: Callable[[Column], Column] = is_hhmm,
) -> Column:
    """Check a plain-text value against its declared type. Unknown types accept any value."""
    number = parse_number(text)
    return first_match(
        [
            (var_type == "choices", array_contains(codes, text)),
            (var_type == "numeric", number.isNotNull()),
            (var_type.isin(*_INTEGER_TYPES), is_whole(number)),
            (var_type == "time", is_time(text)),
        ],
        otherwise=True,
    ).eqNullSafe(True)


def _representative_value_sql(column: StructField, var_type: str | None) -> str:
    """Build SQL that reduces a column's cardinality without changing its validation results.

    Whole numbers map to 0 and all other numbers to 0.5 or -0.5.
    """
    name = quoted(column.name)
    if var_type in ("choices", "time"):
        return name
    if isinstance(column.dataType, NumericType):
        return f"sign({name} - rint({name})) / 2 AS {name}"
    if var_type in ("numeric", *_INTEGER_TYPES):
        return f"string({name}) AS {name}"
    return f"if(string({name}) <> '', 'anything', NULL) AS {name}"


def _conformance_status(variable: Variable | None) -> str:
    if variable is None:
        return "undefined"
    return "no_domain" if variable.coded and not variable.labels else "checked"


def _build_rules_table(
    df: DataFrame, names: Sequence[str], declarations: Declarations
) -> DataFrame:
    entries = (declarations.get(name, Variable(None)) for name in names)
    rows = [
        (
            position,
            name,
            _conformance_status(declarations.get(name)),
            entry.var_type,
            list(entry.labels),
        )
        for position, (name, entry) in enumerate(zip(names, entries))
    ]
    schema = "place int, variable string, status string, var_type string, codes array<string>"
    return create_literal_table(df.sparkSession, rows, schema)


def check_conformance(
    df: DataFrame,
    declarations: Declarations,
    is_time: Callable[[Column], Column] = is_hhmm,
    numeric_text_columns: Collection[str] = (),
) -> DataFrame:
    """Validate ``df``, returning ``status``, ``n_values`` and ``n_bad`` per ``column_name``.

    The status is ``undefined`` without a declaration and ``no_domain`` for a coded column without
    a code list; ``n_bad`` is null for both. Otherwise it is ``checked``, and ``n_bad`` counts
    unlisted codes and type mismatches. Nulls and empty strings are not counted as values.

    ``numeric_text_columns`` names string columns that were written from numbers, in which ``1.0``
    matches the code ``1``. Values are counted first, so each distinct value is validated once.
    """
    entries = {name: declarations.get(name, Variable(None)) for name in df.columns}
    rules_df = _build_rules_table(df, df.columns, declarations)
    reduced_df = df.selectExpr(
        *(
            _representative_value_sql(column, entries[column.name].var_type)
            for column in df.schema
        )
    )
    is_numeric_text = array_contains(
        string_array_literal(numeric_text_columns), col("variable")
    )
    normalized_value = when(
        is_numeric_text, to_plain_string(parse_number(col("value")), DoubleType())
    )
    is_valid = conforms(
        coalesce(normalized_value, "value"), col("var_type"), col("codes"), is_time
    )
    validated_df = (
        value_counts(reduced_df, df.columns)
        .filter("value <> ''")
        .join(rules_df, "variable")
        .select("variable", "status", "n", is_valid)
    )
    # Add a zero count for every column so that columns without values stay in the result.
    return (
        rules_df.selectExpr(
            "variable AS column_name", "status", "0 AS n", "true AS fits"
        )
        .union(validated_df)
        .groupBy("column_name", "status")
        .agg(
            expr("sum(n) AS n_values"),
            expr("if(status = 'checked', sum(if(fits, 0, n)), NULL) AS n_bad"),
        )
    )


def check_text_records(
    records: DataFrame,
    header: Sequence[str],
    declarations: Declarations,
    is_time: Callable[[Column], Column] = is_hhmm,
) -> DataFrame:
    """Validate untyped records (``record_no`` and ``fields``) like :func:`check_conformance`.

    Records whose field count differs from ``header`` are ignored. Each column also gets
    ``n_chars``, ``first_bad_record`` and ``is_number``, which is true if some values are numeric
    and all others are ``NA``. That flag decides whether ``1.0`` matches the code ``1``, but is
    known only after aggregation. A single aggregation therefore validates every value as both
    text and number, and shuffles at most one row per column and task.
    """
    rules_df = _build_rules_table(records, header, declarations)
    value = col("value")
    number = col("number")
    well_formed_fields = when(size("fields") == len(header), col("fields"))
    cells_df = (
        records.select(
            "record_no", posexplode(well_formed_fields).alias("place", "value")
        )
        .filter("value <> ''")
        .join(rules_df, "place")
        .withColumn("number", parse_number(value))
        .withColumn(
            "fits_text", conforms(value, col("var_type"), col("codes"), is_time)
        )
    )
    is_integer_code = (col("var_type") == "choices") & is_whole(number)
    is_listed = array_contains(
        "codes", to_plain_string(number, DoubleType())
    ).eqNullSafe(True)
    is_valid_as_number = when(is_integer_code, is_listed).otherwise(col("fits_text"))
    cells_df = cells_df.withColumn("fits_number", is_valid_as_number)
    totals_df = cells_df.groupBy("place").agg(
        count("*").alias("n_values"),
        F.sum(length(value)).alias("n_chars"),
        count(number).alias("n_numbers"),
        count_if(value == _MISSING_NUMBER).alias("n_missing"),
        *(
            expr(
                f"struct(count_if(NOT {valid_flag}) n, min(if({valid_flag}, NULL, record_no)) first) {alias}"
            )
            for valid_flag, alias in (
                ("fits_text", "bad_texts"),
                ("fits_number", "bad_numbers"),
            )
        ),
    )
    is_numeric = expr("n_numbers > 0 AND n_numbers + n_missing = n_values")
    return (
        rules_df.join(totals_df, "place", "left")
        .withColumn("is_number", is_numeric.eqNullSafe(True))
        .withColumn("bad", expr("if(is_number, bad_numbers, bad_texts)"))
        .selectExpr(
            *("variable AS column_name", "is_number", "status"),
            *("zeroifnull(n_values) AS n_values", "zeroifnull(n_chars) AS n_chars"),
            "if(status = 'checked', zeroifnull(bad.n), NULL) AS n_bad",
            "if(status = 'checked', bad.first, NULL) AS first_bad_record",
        )
    )

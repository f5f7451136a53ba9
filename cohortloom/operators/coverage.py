"""Join key coverage between a base table and the tables joined to it."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline_outer, lit

from cohortloom.functions.names import text_literal


def key_coverage(
    visits: DataFrame,
    tables: Mapping[str, DataFrame],
    subject_column: str,
    visit_column: str,
) -> DataFrame:
    """Report key counts, orphan keys, unmatched visits and maximum fan-out per ``table_name``.

    Null keys match each other. The keys of all tables are counted together, per visit and then
    per subject, which takes one scan of each table and no join.
    """
    tagged_dfs = (
        df.select(subject_column, visit_column, lit(table_index).alias("table_no"))
        for table_index, df in enumerate([visits, *tables.values()])
    )
    table_indices = range(len(tables) + 1)
    per_key_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(subject_column, visit_column)
        .agg(*(expr(f"count_if(table_no = {n}) AS rows{n}") for n in table_indices))
    )
    per_subject_df = per_key_df.groupBy(subject_column).agg(
        *(expr(f"sum(rows{n}) AS total{n}") for n in table_indices),
        *(expr(f"max(rows{n}) AS most{n}") for n in table_indices),
        *(expr(f"count_if(rows{n} > 0) AS keys{n}") for n in table_indices),
        *(
            expr(f"count_if(rows{n} > 0 AND rows0 > 0) AS matched{n}")
            for n in table_indices
        ),
    )
    reports_sql = ", ".join(f"""struct(
            {text_literal(name)} AS table_name,
            sum(keys{n}) AS n_keys,
            sum(keys{n} - matched{n}) AS n_orphan_keys,
            count_if(total{n} > 0 AND total0 = 0) AS n_unknown_subjects,
            sum(keys0 - matched{n}) AS n_visits_without,
            max(most{n}) AS max_rows_per_key,
            max(total{n}) AS max_rows_per_subject
        )""" for n, name in enumerate(tables, start=1))
    totals_df = per_subject_df.selectExpr(f"array({reports_sql}) AS reports")
    return totals_df.select(inline_outer("reports")).fillna(0)

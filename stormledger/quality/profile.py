"""Column profiling: null counts, distinct counts and numeric ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from stormledger.functions.numbers import finite_or_null
from stormledger.schemas import DOUBLE, INT, types_of


def profile_columns(df: DataFrame, **group_by: Column) -> DataFrame:
    """Return statistics per group and ``column_name``. Only numeric columns get a zero count and finite min/max.

    All columns are unpivoted and counted by value in one scan, so distinct counts are exact and frequent
    values are partially aggregated before the shuffle.
    """
    numeric_columns = [
        name
        for name, data_type in types_of(df.schema).items()
        if data_type in (INT, DOUBLE)
    ]
    stack_args = ", ".join(
        f"'{name}', "
        + (
            f"string(NULL), double({name})"
            if name in numeric_columns
            else f"string({name}), double(NULL)"
        )
        for name in df.columns
    )
    stack_expr = expr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, text, number)"
    )
    is_null = "text IS NULL AND number IS NULL"
    return (
        df.select(
            *(column.alias(name) for name, column in group_by.items()), stack_expr
        )
        .groupBy(*group_by, "column_name", "text", "number")
        .count()
        .groupBy(*group_by, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr(f"sum(IF({is_null}, count, 0)) AS null_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            when(
                col("column_name").isin(numeric_columns),
                expr("sum(IF(number = 0, count, 0))"),
            ).alias("zero_count"),
            F.min(finite_or_null("number")).alias("min_value"),
            F.max(finite_or_null("number")).alias("max_value"),
        )
    )

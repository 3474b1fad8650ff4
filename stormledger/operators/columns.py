"""Projection helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` once per row regardless of downstream use.

    Predicate pushdown inlines a projected expression everywhere the filter references it. Producing the
    column with a generator prevents this, because Spark cannot push the filter below that generator.
    """
    return df.select("*", explode(array(expr)).alias(output_col))

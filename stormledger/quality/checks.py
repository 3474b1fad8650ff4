"""Generic data quality checks. Each returns its violations, so a valid table yields no rows.

A rule is a name and an SQL condition that is true for an invalid row. A null result is not a violation.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    when,
)

from stormledger.errors import CheckFailedError
from stormledger.functions.text import sql_in_list, sql_text
from stormledger.functions.times import seconds_between, timestamp
from stormledger.operators.keyed import with_group_totals

Rules = Mapping[str, str]

WARN_AFTER = timedelta(days=2)
ERROR_AFTER = timedelta(days=7)
EXAMPLES_IN_MESSAGE = 5


def any_rule_violated(rules: Rules) -> str:
    """Return an SQL condition matching rows that violate at least one rule."""
    return " OR ".join(f"({condition})" for condition in rules.values())


def _violated_rule_names_sql(rules: Rules) -> str:
    return ", ".join(
        f"IF({condition}, {sql_text(name)}, NULL)" for name, condition in rules.items()
    )


def violated_rule_names(rules: Rules) -> Column:
    """Return the comma-separated names of the rules that a row violates."""
    return expr(f"concat_ws(',', {_violated_rule_names_sql(rules)})")


def explode_violations(
    df: DataFrame, rules: Rules, output_column: str = "rule"
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in ``output_column``."""
    violations = df.filter(any_rule_violated(rules)).selectExpr(
        "*", f"explode(array({_violated_rule_names_sql(rules)})) AS {output_column}"
    )
    return violations.filter(f"{output_column} IS NOT NULL")


def find_invalid_rows(
    df: DataFrame, rules: Rules, output_column: str = "rules"
) -> DataFrame:
    """Return rows that violate any rule, with the comma-separated rule names in ``output_column``."""
    return df.filter(any_rule_violated(rules)).withColumn(
        output_column, violated_rule_names(rules)
    )


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, identified by ``column_name``."""
    return explode_violations(
        df, {column: f"{column} IS NULL" for column in columns}, "column_name"
    )


def find_negative_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per negative value in ``columns``, with its ``column_name`` and ``bad_value``."""
    return _with_bad_value(df, {column: f"{column} < 0" for column in columns})


def find_unexpected_values(
    df: DataFrame, accepted_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the ``row_count`` for each ``column_name`` and ``bad_value`` outside the accepted values."""
    rules = {
        column: f"{column} NOT IN {sql_in_list(values)}"
        for column, values in accepted_values.items()
    }
    return (
        _with_bad_value(df, rules)
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def _with_bad_value(df: DataFrame, rules_by_column: Rules) -> DataFrame:
    cases = " ".join(
        f"WHEN {sql_text(column)} THEN {column}" for column in rules_by_column
    )
    return explode_violations(df, rules_by_column, "column_name").withColumn(
        "bad_value", expr(f"CASE column_name {cases} END")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate non-null key with its ``row_count`` and number of distinct rows (``version_count``).

    Duplicates are detected on the key column alone; full rows are compared only for the duplicate keys.
    """
    duplicates = with_group_totals(
        df.filter(isnotnull(key)), [key], "row_count > 1", row_count=count("*")
    )
    return (
        duplicates.distinct()
        .groupBy(key, "row_count")
        .agg(count("*").alias("version_count"))
    )


def find_grain_duplicates(df: DataFrame, grain: Sequence[str], key: str) -> DataFrame:
    """Return duplicate ``grain`` combinations with ``row_count`` and distinct ``key_count``. Nulls compare equal."""
    counts = df.groupBy(*grain).agg(
        count("*").alias("row_count"), count_distinct(key).alias("key_count")
    )
    return counts.filter("row_count > 1")


def reconcile_mart(
    mart: DataFrame, recount: DataFrame, key: str, measures: Mapping[str, str]
) -> DataFrame:
    """Compare a mart with a recount and return mismatched keys as ``mart_only``, ``events_only`` or ``differs``.

    ``measures`` maps each column to its suffix after ``mart_`` and ``recount_`` in the output. Null keys never match.
    """

    def prefix_measures(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            key,
            f"true AS in_{prefix}",
            *(f"{column} AS {prefix}_{suffix}" for column, suffix in measures.items()),
        )

    measures_differ = " OR ".join(
        f"mart_{suffix} IS DISTINCT FROM recount_{suffix}"
        for suffix in measures.values()
    )
    problem_sql = f"""CASE
        WHEN in_recount IS NULL THEN 'mart_only' WHEN in_mart IS NULL THEN 'events_only' WHEN {measures_differ} THEN 'differs'
    END AS problem"""
    measure_columns = (
        f"{prefix}_{suffix}"
        for prefix in ("mart", "recount")
        for suffix in measures.values()
    )
    joined = prefix_measures(mart, "mart").join(
        prefix_measures(recount, "recount"), key, "full"
    )
    return joined.selectExpr(key, problem_sql, *measure_columns).filter(
        "problem IS NOT NULL"
    )


def check_freshness(
    df: DataFrame,
    check_times: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the age and status of the latest ``fetched_at`` at each check time. Empty input has status ``error``."""
    age = col("age_seconds")
    status = when(age <= warn_after.total_seconds(), "pass").when(
        age <= error_after.total_seconds(), "warn"
    )
    return (
        df.agg(F.max("fetched_at").alias("last_fetched_at"))
        .select(
            explode(array(*map(timestamp, check_times))).alias("checked_at"),
            "last_fetched_at",
        )
        .withColumn(
            "age_seconds", seconds_between(col("last_fetched_at"), col("checked_at"))
        )
        .withColumn("status", status.otherwise("error"))
    )


def require_no_violations(violations: DataFrame, check_name: str) -> None:
    """Raise ``CheckFailedError`` with sample rows if there are any violations."""
    if examples := violations.take(EXAMPLES_IN_MESSAGE):
        raise CheckFailedError(
            f"{check_name} failed, for example: {[row.asDict() for row in examples]}"
        )

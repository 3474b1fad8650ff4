"""The warehouse's data tests, run as a single query in which tests on the same table share a scan."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stormledger.errors import CheckFailedError
from stormledger.functions.cohorts import REGION_FLAGS
from stormledger.functions.text import sql_in_list
from stormledger.ingest.confirmed import EVENT_TYPE
from stormledger.ingest.reports import REPORT_TYPE
from stormledger.quality import event_rules as rules
from stormledger.quality.checks import any_rule_violated
from stormledger.schemas import BIGINT, COUNT_COLUMNS, STRING, struct, string_fields
from stormledger.sources.literals import literal_table
from stormledger.warehouse.intensity import DEFINITION_RULES, validate_dimension
from stormledger.warehouse.store import Warehouse

Relations = Mapping[str, DataFrame]

OUTCOMES = struct(
    **string_fields("table_name", "test_name", "column_name"),
    failures=BIGINT,
    status=STRING,
)


class DataTest(NamedTuple):
    """Counts the rows matching ``condition`` in ``table``, or in the DataFrame ``derive`` builds from all tables.

    If ``value`` is set, it instead counts distinct values that occur in more than ``allowed`` matching rows.
    ``same_as`` names another table with identical values, row for row, whose failure count is reused.
    """

    table: str
    name: str
    column: str = "*"
    condition: str = "true"
    value: str = "NULL"
    allowed: int = 0
    derive: Callable[[Relations], DataFrame] | None = None
    same_as: str | None = None


def not_null(table: str, *columns: str) -> list[DataTest]:
    return [
        DataTest(table, "not_null", column, f"{column} IS NULL") for column in columns
    ]


def primary_key(table: str, column: str, same_as: str | None = None) -> list[DataTest]:
    unique_test = DataTest(
        table,
        "unique",
        column,
        f"{column} IS NOT NULL",
        column,
        allowed=1,
        same_as=same_as,
    )
    return [*not_null(table, column), unique_test]


def accepted_values(table: str, **allowed: Sequence[str]) -> list[DataTest]:
    return [
        DataTest(
            table,
            "accepted_values",
            column,
            f"{column} NOT IN {sql_in_list(values)}",
            column,
        )
        for column, values in allowed.items()
    ]


def non_negative(table: str, *columns: str) -> list[DataTest]:
    return [
        DataTest(table, "non_negative", column, f"{column} < 0") for column in columns
    ]


WAREHOUSE_TESTS = (
    *primary_key("raw_confirmed", "event_id"),
    *accepted_values("raw_confirmed", event_type=[EVENT_TYPE]),
    *primary_key("raw_preliminary", "report_id"),
    *accepted_values("raw_preliminary", report_type=[REPORT_TYPE]),
    *primary_key("stg_confirmed", "event_id", same_as="raw_confirmed"),
    *not_null("stg_confirmed", *rules.TIME_COLUMNS, "state"),
    *primary_key("stg_preliminary", "event_id", same_as="raw_preliminary"),
    *not_null("stg_preliminary", *rules.TIME_COLUMNS, "state"),
    *primary_key("intensity_ratings", "rating_code"),
    *accepted_values("intensity_ratings", **rules.ACCEPTED_RATING_VALUES),
    *primary_key("dim_intensities", "rating_code"),
    DataTest(
        "dim_intensities", "is_invalid", condition=any_rule_violated(DEFINITION_RULES)
    ),
    DataTest(
        "dim_intensities",
        "is_missing",
        condition="is_missing",
        derive=lambda relations: validate_dimension(relations["dim_intensities"]),
    ),
    *primary_key("fct_events", "event_key"),
    *not_null("fct_events", "event_id", *rules.TIME_COLUMNS, "state"),
    *accepted_values("fct_events", **rules.ACCEPTED_EVENT_VALUES),
    *non_negative("fct_events", *rules.CASUALTY_COLUMNS),
    DataTest(
        "fct_events", "event_domains", condition=any_rule_violated(rules.DOMAIN_RULES)
    ),
    DataTest(
        "fct_events",
        "preliminary_unset",
        condition=any_rule_violated(rules.UNSET_RULES),
    ),
    DataTest(
        "fct_events",
        "preliminary_cutoff",
        derive=lambda relations: rules.find_superseded_reports(relations["fct_events"]),
    ),
    *primary_key("agg_annual", "year"),
    *non_negative("agg_annual", *COUNT_COLUMNS),
    DataTest(
        "agg_annual",
        "annual_reconciles",
        derive=lambda relations: rules.reconcile_annual_mart(
            relations["agg_annual"], relations["fct_events"]
        ),
    ),
    *not_null("agg_county", "state"),
    *non_negative("agg_county", *COUNT_COLUMNS, "injuries"),
    DataTest(
        "agg_county", "unique_grain", value="to_json(struct(state, county))", allowed=1
    ),
    *not_null("agg_monthly", "month_number"),
    *accepted_values("agg_monthly", region=list(REGION_FLAGS)),
    *non_negative("agg_monthly", *COUNT_COLUMNS),
    DataTest("agg_monthly", "month_domain", condition=rules.MONTH_OUT_OF_RANGE),
)


class Outcome(NamedTuple):
    table_name: str
    test_name: str
    column_name: str
    failures: int
    status: str


def _flag_matching_rows(
    df: DataFrame, indexed_tests: Sequence[tuple[int, DataTest]]
) -> DataFrame:
    """Return one row per input row and test whose condition it matches."""
    match_exprs = ", ".join(f"""CASE WHEN {test.condition}
            THEN struct({index} AS test, {test.allowed} AS allowed, string({test.value}) AS value)
        END""" for index, test in indexed_tests)
    return (
        df.selectExpr(f"explode(array({match_exprs})) AS mark")
        .filter("mark IS NOT NULL")
        .select("mark.*")
    )


def run_tests(
    relations: Relations, tests: Sequence[DataTest] = WAREHOUSE_TESTS
) -> list[Outcome]:
    """Return the outcome of every test, without failing fast. Consecutive tests on the same table share a scan."""
    index_by_test = {(test.table, test.name): index for index, test in enumerate(tests)}
    result_indices = [
        index_by_test.get((test.same_as, test.name), index)
        for index, test in enumerate(tests)
    ]
    tests_to_run = [
        (index, test)
        for index, test in enumerate(tests)
        if result_indices[index] == index
    ]
    match_dfs = [
        _flag_matching_rows(
            derive(relations) if derive else relations[table], list(indexed_tests)
        )
        for (table, derive), indexed_tests in groupby(
            tests_to_run, lambda item: (item[1].table, item[1].derive)
        )
    ]
    failures = dict(
        reduce(DataFrame.union, match_dfs)
        .groupBy("test", "allowed", "value")
        .count()
        .filter("count > allowed")
        .groupBy("test")
        .agg(expr("sum(IF(value IS NULL, count, 1))"))
        .collect()
    )
    return [
        Outcome(
            test.table,
            test.name,
            test.column,
            failures.get(index, 0),
            "fail" if index in failures else "pass",
        )
        for index, test in zip(result_indices, tests, strict=True)
    ]


class QualityReport:
    """Runs the test suite and stores the outcomes in a warehouse table, with a summary in the table's metadata."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("test_outcomes", OUTCOMES)

    def _versions(self) -> dict[str, int]:
        return {
            name: table.version() for name, table in self.warehouse.tables().items()
        }

    def run(self, ratings: DataFrame) -> None:
        """Test the warehouse and the rating lookup that it was built from."""
        versions = self._versions()
        outcomes = run_tests(
            {**self.warehouse.relations(), "intensity_ratings": ratings}
        )
        failed = [".".join(outcome[:3]) for outcome in outcomes if outcome.failures]
        metadata = {
            "tests": len(outcomes),
            "passed": len(outcomes) - len(failed),
            "failed": failed,
            "tested": versions,
        }
        self.table.replace(
            literal_table(self.warehouse.spark, outcomes, OUTCOMES).coalesce(1),
            metadata,
        )

    def require_pass(self) -> None:
        """Raise to block publishing unless all tests passed. Any write to a tested table invalidates the results."""
        metadata = self.table.notes()
        if metadata.get("tested") != self._versions():
            raise CheckFailedError(
                "the data tests have not been run on the current tables"
            )
        if failed := metadata["failed"]:
            raise CheckFailedError(
                f"{len(failed)} of {metadata['tests']} tests failed: {', '.join(failed)}"
            )

"""Cohort states and the regions used to compare them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, upper

from stormledger.functions.text import map_lookup, null_if_empty, sql_in_list

# Postal codes of the 13 cohort states.
STATE_CODES = {
    "ALABAMA": "AL",
    "ARKANSAS": "AR",
    "COLORADO": "CO",
    "GEORGIA": "GA",
    "IOWA": "IA",
    "KANSAS": "KS",
    "LOUISIANA": "LA",
    "MISSISSIPPI": "MS",
    "NEBRASKA": "NE",
    "OKLAHOMA": "OK",
    "SOUTH DAKOTA": "SD",
    "TENNESSEE": "TN",
    "TEXAS": "TX",
}
COHORT_STATES = tuple(STATE_CODES.values())

# Flag column and states for each region, in publication order. The regions are analysis
# conventions, not meteorological boundaries, and they overlap.
REGION_FLAGS = {
    "alabama": "is_alabama",
    "dixie": "is_dixie_cohort",
    "tornado": "is_tornado_cohort",
}
REGION_STATES = {
    "alabama": ("AL",),
    "dixie": ("AL", "AR", "GA", "LA", "MS", "TN"),
    "tornado": ("CO", "IA", "KS", "NE", "OK", "SD", "TX"),
}


def state_code(state: Column | str, fold_case: bool = False) -> Column:
    """Map a cohort state's full name (case-insensitive) to its postal code. Other values pass through untrimmed.

    ``fold_case`` uppercases those values. The baseline extract sets it and so accepts ``al``; the loader doesn't.
    """
    upper_state = upper(state)
    return coalesce(
        map_lookup(STATE_CODES, upper_state),
        null_if_empty(upper_state if fold_case else state),
    )


def is_cohort_code(code: str) -> Column:
    return expr(f"{code} IN {sql_in_list(COHORT_STATES)}")


def is_cohort_state(state: str, fold_case: bool = False) -> Column:
    """Return whether ``state_code`` resolves to a cohort state; never null."""
    code = f"upper({state})" if fold_case else state
    return expr(
        f"(upper({state}) IN {sql_in_list(STATE_CODES)} OR {code} IN {sql_in_list(COHORT_STATES)}) IS TRUE"
    )


def cohort_flags(code: str) -> dict[str, Column]:
    """Build the three region flag columns from a state code."""
    return {
        flag: expr(f"{code} IN {sql_in_list(REGION_STATES[region])}")
        for region, flag in REGION_FLAGS.items()
    }


def region_names_from_flags() -> Column:
    """Return an array with one element per region: its name if the event's flag is true, otherwise null."""
    region_exprs = (
        f"IF({flag}, '{region}', NULL)" for region, flag in REGION_FLAGS.items()
    )
    return expr(f"array({', '.join(region_exprs)})")

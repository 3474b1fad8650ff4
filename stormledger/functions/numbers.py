"""Numeric parsing and validation for untrusted input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nanvl,
    regexp_extract,
    replace,
    rlike,
    substring,
    upper,
    when,
)

from stormledger.functions.text import (
    WHITESPACE_PATTERN,
    map_lookup,
    padded,
    strip,
    anchor_pattern,
)

# Stricter than Spark's cast, which also accepts "NaN", "1d" and hexadecimal floats.
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Multiplier for each damage amount suffix.
DOLLAR_MULTIPLIERS = {"K": 1_000, "M": 1_000_000, "B": 1_000_000_000}


def _null_if_infinite(number: Column) -> Column:
    """Replace infinite values with null: infinity minus itself is NaN, which ``nanvl`` maps to null.

    Referencing ``number`` several times also triggers subexpression elimination, so Spark compiles it once into a
    separate method. Inlining it for a wide row generates a method too large for the JIT, which triples the cost.
    """
    return nanvl(number - (number - number), lit(None))


def parse_double(column: str) -> Column:
    """Parse a decimal string with an optional exponent as a finite double; null for anything else."""
    return _null_if_infinite(
        when(
            rlike(column, lit(padded(DECIMAL_PATTERN))),
            strip(column).try_cast("double"),
        )
    )


def parse_integer(column: str) -> Column:
    """Parse a decimal string as a 32-bit integer, rounding half away from zero; null if invalid or out of range."""
    return F.round(parse_double(column)).try_cast("int")


def parse_dollars(column: str) -> Column:
    """Parse dollar amounts such as ``12.5K``, ``1,250k`` or ``1.3 B``; null if missing or malformed."""
    amount = replace(upper(strip(column)), lit(","))
    pattern = anchor_pattern(
        f"{WHITESPACE_PATTERN}*+({DECIMAL_PATTERN}){WHITESPACE_PATTERN}*+[{''.join(DOLLAR_MULTIPLIERS)}]?"
    )
    scale = coalesce(map_lookup(DOLLAR_MULTIPLIERS, substring(amount, -1, 1)), lit(1))
    return _null_if_infinite(
        scale
        * when(
            amount.rlike(pattern), regexp_extract(amount, pattern, 1).try_cast("double")
        )
    )


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return expr(f"CASE WHEN abs({column}) < double('inf') THEN {column} END")


def positive_or_null(column: str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return expr(
        f"CASE WHEN {column} > 0 AND {column} < double('inf') THEN {column} END"
    )


def positive_total(column: str) -> Column:
    """Sum the finite, positive values, returning 0 if there are none."""
    return coalesce(F.sum(positive_or_null(column)), lit(0)).alias(column)

"""String helpers for trimming, empty values and lookups."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, trim, try_element_at, upper

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(column: str) -> Column:
    """Trim all Unicode whitespace; SQL's ``trim`` removes only spaces.

    Trimming a large character set is slow, so it is skipped for strings with printable ASCII at both ends.
    """
    is_trimmed = f"{column} BETWEEN '!' AND '~' AND substring({column}, -1) >= '!' AND substring({column}, -1) <= '~'"
    return expr(
        f"IF({is_trimmed}, {column}, btrim({column}, {sql_text(WHITESPACE_CHARS)}))"
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def normalize_place_name(text: Column | str) -> Column:
    """Normalize a place name for comparison: trim spaces, uppercase, and return null if empty."""
    return null_if_empty(upper(trim(text)))


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string. Java's ``$`` would also accept a trailing line break."""
    return rf"\A(?:{pattern})\z"


def padded(pattern: str) -> str:
    """Anchor a regex to match the entire string, allowing leading and trailing whitespace."""
    return anchor_pattern(f"{WHITESPACE_PATTERN}*+(?:{pattern}){WHITESPACE_PATTERN}*+")


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a small constant mapping of strings or integers; null if not found."""
    if not mapping:
        return lit(None)
    entries = (
        sql_text(item) if isinstance(item, str) else repr(item)
        for pair in mapping.items()
        for item in pair
    )
    return try_element_at(expr(f"map({', '.join(entries)})"), key)


def sql_text(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal, escaping ``${...}`` to prevent variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def sql_in_list(values: Iterable[str]) -> str:
    """Format strings as the parenthesized value list of a SQL ``IN`` clause."""
    return f"({', '.join(map(sql_text, values))})"

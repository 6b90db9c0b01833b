"""Parsers for numbers and identifiers that the source stores as strings. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "#"
MAX_INSTALLATION_LENGTH = 99
PERSON_TAX_ID_DIGITS = 11
COMPANY_TAX_ID_DIGITS = 14

# Spark's cast alone would also accept tabs and line breaks around the digits.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# Like _INTEGER_PATTERN, but stops at the first comma and allows dots anywhere.
_BRAZILIAN_NUMBER_PATTERN = r"\A[ .]*+[+-]?\.*+[0-9][0-9.]*+[ .]*+(?:,|\z)"


def parse_integer(text: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint. Return null for other input."""
    return F.expr(
        f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"
    )


def whole_kwh(text: str) -> Column:
    """Parse the integer kWh from a Brazilian-format number such as `1.234,56`. Return null if unparseable.

    Every dot is treated as a thousands separator, and decimals are truncated rather than rounded. Null, blank
    and sign-only strings parse as 0.
    """
    integer_part = f"replace(substring_index({text}, ',', 1), '.', '')"
    return F.expr(f"""
        CASE WHEN {text} RLIKE r'{_BRAZILIAN_NUMBER_PATTERN}' THEN try_cast({integer_part} AS bigint)
             WHEN {text} IS NULL OR trim({integer_part}) IN ('', '+', '-') THEN 0
        END""")


def classify_kwh_format(text: str, whole_kwh_col: str) -> Column:
    """Classify the format of a raw kWh string, given its parsed `whole_kwh` value.

    A string is ambiguous if it has a dot that cannot be a thousands separator, as in `12.5` or `1,234.56`.
    """
    raw_value = F.col(text)
    return (
        F.when(raw_value.isNull(), "missing")
        .when(F.isnull(whole_kwh_col), "unreadable")
        .when(raw_value.rlike(r"\A[^0-9,]*+(,|\z)"), "blank")
        .when(
            raw_value.rlike(r"\A[^,]*+,[^.]*+\.|\.(?![0-9]{3}(?![0-9]))"), "ambiguous"
        )
        .when(raw_value.rlike(r"\A[^0-9]*-"), "negative")
        .otherwise("ok")
    )


def dropped_wh(text: str) -> Column:
    """Return the fraction that `whole_kwh` truncates after the first comma, in Wh (thousandths of a kWh)."""
    return F.rpad(F.regexp_extract(text, r"\A[^,]*,([0-9]{0,3})", 1), 3, "0").cast(
        "int"
    )


def installation_of(composite_key: str) -> Column:
    """Extract the installation from `<tax id>#<installation>`. Use the whole key if it has no separator."""
    start = F.instr(composite_key, KEY_SEPARATOR) + 1
    return F.replace(
        F.substring(composite_key, start, MAX_INSTALLATION_LENGTH), F.lit(KEY_SEPARATOR)
    )


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def significant_digits(text: str) -> Column:
    """Extract the ASCII digits and strip leading zeros."""
    return F.regexp_replace(text, r"\A[^1-9]+|[^0-9]+", "")


def tax_id(text: str) -> Column:
    """Normalize a personal or company tax id to digits only. Return null if the digit count is invalid."""
    digits = extract_digits(text)
    return F.when(
        F.length(digits).isin(PERSON_TAX_ID_DIGITS, COMPANY_TAX_ID_DIGITS), digits
    )

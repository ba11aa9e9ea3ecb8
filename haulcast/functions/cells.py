"""Column expressions for parsing raw export strings: whitespace, numbers, months, location paths and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Validate with a regex because a cast alone also accepts `nan`, `1d` and hexadecimal numbers. Nearly all values
# are plain numbers, which take a fast path that skips trimming and the overflow check.
_PLAIN_NUMBER_PATTERN = r"\A-?\d{1,20}+(?:\.\d*+)?\z"
_UNSIGNED_NUMBER_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER_PATTERN = rf"\A[+-]?{_UNSIGNED_NUMBER_PATTERN}\z"
_NUMBER_OR_INFINITY_PATTERN = (
    rf"\A[+-]?(?:{_UNSIGNED_NUMBER_PATTERN}|(?i:inf|infinity))\z"
)
_MONTH_PATTERN = rf"\A{_WHITESPACE_PATTERN}*+((?:19|20|21)\d\d[-/]?(?:0[1-9]|1[0-2])){_WHITESPACE_PATTERN}*+\z"

# Columns that may contain a full year-month value, in priority order.
MONTH_COLUMNS = ("mes", "ano_mes", "calmonth", "amsmon")


def trim_whitespace(col: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def trim_to_null(col: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.nullif(trim_whitespace(col), F.lit(""))


def parse_number(col_name: str) -> Column:
    """Parse a string column as a finite double, or null if invalid. Decimal commas are not supported."""
    raw = F.col(col_name)
    trimmed = trim_whitespace(col_name)
    is_number = trimmed.rlike(_NUMBER_PATTERN) & (
        F.abs(trimmed.try_cast("double")) < float("inf")
    )
    return (
        F.when(raw.rlike(_PLAIN_NUMBER_PATTERN), raw)
        .when(is_number, trimmed)
        .try_cast("double")
    )


def parse_measurement(col_name: str) -> Column:
    """Parse a manually entered measurement, accepting decimal commas and preserving infinities for reporting."""
    raw = F.col(col_name)
    cleaned = F.translate(trim_whitespace(col_name), ",", ".")
    reading = F.when(raw.rlike(_PLAIN_NUMBER_PATTERN), raw).when(
        cleaned.rlike(_NUMBER_OR_INFINITY_PATTERN), cleaned
    )
    # Adding zero normalizes -0.0 to 0.0.
    return reading.try_cast("double") + 0.0


def parse_month(col: Column | str) -> Column:
    """Parse YYYYMM, YYYY-MM or YYYY/MM as the first day of that month, or null if invalid.

    Only years 1900 to 2199 are accepted, which bounds every list of months in this library at 3,600 entries.
    """
    matched = F.regexp_extract(col, _MONTH_PATTERN, 1)
    return F.make_date(
        matched.substr(1, 4).try_cast("int"),
        matched.substr(-2, 2).try_cast("int"),
        F.lit(1),
    )


def parse_month_column(columns: Sequence[str]) -> Column:
    """Parse the month from whichever month columns appear in `columns`. Return a null date if there are none."""
    if "amsyear" in columns and "amsmon" in columns:
        month = F.regexp_replace(trim_whitespace("amsmon"), r"\A\d\z", "0$0")
        year = F.when(month.rlike(r"\A\d{6}\z"), "").otherwise(
            trim_whitespace("amsyear")
        )
        return parse_month(F.concat(year, month))
    for name in MONTH_COLUMNS:
        if name in columns:
            return parse_month(name)
    return F.lit(None).cast("date")


def extract_group_from_path(path: Column | str) -> Column:
    """Extract the group from a location path: the fourth of five or more segments, otherwise the second to last."""
    group_and_asset = F.substring_index(F.substring_index(path, "-", 5), "-", -2)
    return trim_to_null(
        F.when(F.contains(path, F.lit("-")), F.substring_index(group_and_asset, "-", 1))
    )


def extract_asset_from_path(path: Column | str) -> Column:
    """Extract the asset from a location path: the fifth of five or more segments, or the last of two to four."""
    asset = F.substring_index(F.substring_index(path, "-", 5), "-", -1)
    return trim_to_null(F.when(F.contains(path, F.lit("-")), asset))


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.regexp_replace(trim_whitespace(text), f"[{WHITE_SPACE}]+", " ")


def to_ascii(text: Column) -> Column:
    """Apply Unicode NFKD normalization and drop non-ASCII characters, so that `MÊS` becomes `MES`.

    Spark has no built-in normalization function but bundles ICU. Calling it by reflection keeps the work in the JVM.
    """
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(
        has_non_ascii, F.regexp_replace(decomposed, r"\P{ASCII}+", "")
    ).otherwise(text)


def normalize_name(name: Column) -> Column:
    """Uppercase a name and strip accents, spaces and punctuation: `Ano Mês` and `ANO_MES` both give `ANOMES`."""
    return F.upper(F.regexp_replace(to_ascii(name), "[^A-Za-z0-9]+", ""))

"""Parse case numbers in the format ``NNNNNNN-DD.AAAA.J.TR.OOOO``, where J is the judicial branch and TR the court."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    get,
    isnull,
    length,
    lit,
    split,
    substring,
    when,
)

from tallyworks.cases.columns import COURT_ALIAS, CASE_NUMBER
from tallyworks.functions.evaluation import prevent_pushdown
from tallyworks.functions.text import digits_only

NUMBER_DIGITS = 20

# State abbreviations ordered by TR court code, starting at 01.
STATES = (
    "ac al ap am ba ce dft es go ma mt ms mg pa pb pr pe pi rj rn rs ro rr sc se sp to"
)
FEDERAL_REGIONS = 6
LABOUR_REGIONS = 24


def normalize_case_number(typed: Column | str) -> Column:
    """Strip non-digits from a raw case number; return null unless exactly 20 remain. Check digits are not validated."""
    digits = digits_only(typed)
    return when(length(digits) == NUMBER_DIGITS, digits)


def decode_court(number: Column | str) -> Column:
    """Return the search API's court alias for a normalized case number, or null if the court is unsupported."""
    branch = substring(number, 14, 1)
    court_code = substring(number, 15, 2).cast("int")
    return (
        when(branch == "3", "stj")
        .when(
            (branch == "4") & court_code.between(1, FEDERAL_REGIONS),
            concat(lit("trf"), court_code),
        )
        .when(
            (branch == "5") & court_code.between(1, LABOUR_REGIONS),
            concat(lit("trt"), court_code),
        )
        .when(
            branch == "8",
            concat(lit("tj"), get(split(lit(STATES), " "), court_code - 1)),
        )
    )


def parse_case_numbers(requests_df: DataFrame) -> DataFrame:
    """Add the normalized case number, court alias and parsing ``outcome`` to each request."""
    outcome = (
        when(isnull(CASE_NUMBER), "bad_length")
        .when(isnull(COURT_ALIAS), "unknown_court")
        .otherwise("ok")
    )
    return (
        requests_df.withColumn(
            CASE_NUMBER, prevent_pushdown(normalize_case_number("numero"))
        )
        .withColumn(COURT_ALIAS, decode_court(CASE_NUMBER))
        .withColumn("outcome", outcome)
    )

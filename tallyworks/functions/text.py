"""String cleaning for user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(
        text,
        rf"^{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")

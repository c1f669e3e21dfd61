"""Column expressions for text. Whitespace means the space and ASCII control characters 9 to 13."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any run of whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def single_spaced(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space. Null becomes an empty string."""
    return regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")

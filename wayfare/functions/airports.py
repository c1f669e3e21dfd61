"""Airport code normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# Maps each city code sent by the search front end to its canonical airport code.
CITY_AIRPORTS = {"SHS_C": "SHA", "BJS_C": "PEK", "CQS_C": "CKG"}


def airport(code: Column) -> Column:
    """Map a city code to its airport code, leaving other codes and nulls unchanged."""
    cases = (
        when(code == city_code, airport_code)
        for city_code, airport_code in CITY_AIRPORTS.items()
    )
    return coalesce(*cases, code)


def normalize_route(dep_col: str = "dep", arr_col: str = "arr") -> list[Column]:
    """Normalize the departure and arrival columns to airport codes, aliased ``dep`` and ``arr``."""
    return [airport(col(dep_col)).alias("dep"), airport(col(arr_col)).alias("arr")]

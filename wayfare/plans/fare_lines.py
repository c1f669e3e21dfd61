"""Parse and validate the JSON lines in the hourly fare files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnull,
    posexplode,
    size,
    struct,
    transform,
    trim,
    when,
)

from wayfare.functions.fare_json import extract_itineraries_json
from wayfare.functions.parsing import (
    json_object,
    json_string,
    real_date,
    unsigned_int,
    unsigned_number,
)

# The crawler's names for direct-flight and connecting-flight files.
DIRECT = "zhifei"
CONNECTING = "zhongzhuan"
KINDS = (DIRECT, CONNECTING)

# Partial leg schemas, so each job parses only the fields it needs.
LEG_PRESENCE_SCHEMA = "no: string"
LEG_PRICES_SCHEMA = "cs: array<struct<fp: string>>"
LEG_CABINS_SCHEMA = "cs: array<struct<fp: string, cw: variant>>"
_LEG_DETAILS_SCHEMA = """
    airc: string, no: string, sc: string, ec: string, st: string,
    cs: array<struct<cw: string, fp: string, tn: string, dis: string>>"""


def parse_lines(lines: DataFrame, leg_schema: str = LEG_PRESENCE_SCHEMA) -> DataFrame:
    """Parse and validate each line's route ``dc, ac``, departure day ``da`` and itineraries ``dl``.

    ``verdict`` holds the validation status. Values starting with 'bad' mark invalid lines; the
    others are 'no_flights', 'departed' and 'ok'. Surrounding spaces are trimmed from ``kind``.
    """
    line_schema = (
        f"dc: variant, ac: variant, da: string, dl: array<array<struct<{leg_schema}>>>"
    )

    def extract_fields(document: Column) -> Column:
        return struct(
            document.isNotNull().alias("is_object"),
            json_string(document.dc).alias("dc"),
            json_string(document.ac).alias("ac"),
            real_date(document.da).alias("da"),
            document.dl.alias("dl"),
        )

    # The generator blocks predicate pushdown, so the JSON is parsed once, not once per predicate.
    fields = inline(
        transform(array(json_object(col("line"), line_schema)), extract_fields)
    )
    validation_status = (
        when(~col("kind").isin(*KINDS), "bad_kind")
        .when(~col("is_object"), "bad_json")
        .when(isnull("dc") | isnull("ac"), "bad_route")
        .when(isnull("da"), "bad_date")
        .when(isnull("dl"), "bad_list")
        .when(size("dl") == 0, "no_flights")
        .when(col("da") < col("search_day"), "departed")
        .otherwise("ok")
    )
    parsed_lines = lines.withColumn("kind", trim("kind")).select("*", fields)
    return parsed_lines.withColumn("verdict", validation_status).drop("is_object")


def is_valid() -> Column:
    """Return a predicate that is true for parsed lines that passed validation."""
    return ~col("verdict").startswith("bad")


def parse_valid_lines(
    lines: DataFrame, leg_schema: str = LEG_PRESENCE_SCHEMA
) -> DataFrame:
    """Parse direct-flight and connecting-flight lines and keep the valid ones."""
    return parse_lines(lines, leg_schema).filter(is_valid())


def parse_direct_lines(
    lines: DataFrame, leg_schema: str = LEG_PRESENCE_SCHEMA
) -> DataFrame:
    """Parse direct-flight lines and keep the valid ones. Other kinds are never parsed."""
    return parse_valid_lines(lines, leg_schema).filter(col("kind") == DIRECT)


def snapshots(lines: DataFrame) -> DataFrame:
    """Return the valid lines as flat rows, with itineraries ``dl`` as a compact JSON string."""
    itineraries_json = extract_itineraries_json(col("line")).alias("dl")
    return parse_valid_lines(lines).select(
        "line_id",
        "search_day",
        "search_hour",
        "kind",
        "dc",
        "ac",
        "da",
        itineraries_json,
    )


def build_file_report(parsed_lines: DataFrame) -> DataFrame:
    """Return the line count and first line ID per hourly file and validation status."""
    return parsed_lines.groupBy("search_day", "search_hour", "verdict").agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )


def offers(lines: DataFrame) -> DataFrame:
    """Explode valid lines into one typed row per offer, keeping unparseable numbers as nulls."""
    return (
        parse_valid_lines(lines, _LEG_DETAILS_SCHEMA)
        .select("*", posexplode("dl").alias("itinerary_at", "legs"))
        .select("*", posexplode("legs").alias("leg_at", "leg"))
        .select("*", posexplode("leg.cs").alias("offer_at", "offer"))
        .select(
            "line_id",
            *(
                expr(f"{level}_at + 1 AS {level}_no")
                for level in ("itinerary", "leg", "offer")
            ),
            "dc",
            "ac",
            "da",
            "leg.airc",
            col("leg.no").alias("flight_no"),
            "leg.sc",
            "leg.ec",
            "leg.st",
            "offer.cw",
            unsigned_int(col("offer.fp")).alias("fp"),
            unsigned_int(col("offer.tn")).alias("tn"),
            unsigned_number(col("offer.dis")).alias("dis"),
        )
    )

"""Queries that validate fare files, load them into cell tables and convert between layouts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.clock import date_range
from wayfare.jobs import fares as jobs
from wayfare.plans import fare_cells, fare_lines
from wayfare.queries import RUN_DAY
from wayfare.sources.cell_table import CellTable
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs


def _read_checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    inputs.check("fare_lines")
    return inputs.read("fare_lines")


def _create_tall_and_wide_tables(spark: SparkSession) -> tuple[CellTable, CellTable]:
    """Create empty tall and wide fare tables with no version limit."""
    outputs = Outputs.scratch(spark)
    return (
        jobs.get_or_create_fare_table(outputs, jobs.TALL_FARES, max_versions=None),
        jobs.get_or_create_fare_table(outputs, jobs.WIDE_FARES, max_versions=None),
    )


def read_flight_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid fare line into a row with its route, departure date and itineraries."""
    return fare_lines.snapshots(Inputs(spark, data_dir).read("fare_lines"))


def fare_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the hourly fare files and count their lines by validation result.

    Returns one row per crawl hour and result, with the first matching line as a sample. Invalid
    lines are written to the quarantine table with their raw text.
    """
    return jobs.validate_lines(Inputs(spark, data_dir), Outputs.scratch(spark))


def fare_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all fare lines into the yearly tables and return their cells, one version per hour.

    The row key consists of a salt, the route, the departure month and day, and the lead time in
    days. The qualifier is the fare type and the version is the crawl hour. If an hour was crawled
    twice, the later line is kept. Row keys omit the year, so each year has its own table.
    """
    outputs = Outputs.scratch(spark)
    jobs.load_lines(_read_checked_lines(spark, data_dir), outputs, label=data_dir)
    return jobs.read_yearly(outputs).drop("family")


def fare_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each searched flight's daily direct and connecting prices in the yearly tables.

    Uses the last crawl of each search day up to departure. ``price`` is the total of the cheapest
    itinerary whose legs are all priced, or null if that crawl found none.
    """
    outputs = Outputs.scratch(spark)
    jobs.load_lines(_read_checked_lines(spark, data_dir), outputs, label=data_dir)
    return jobs.searched_price_history(Inputs(spark, data_dir), outputs)


def fare_layouts_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the same direct fares into the tall and wide tables and return the cells of both.

    The tall layout suits point lookups of one snapshot; the wide layout suits reading a flight's
    full history. Both store a line's legs as a single flight list.
    """
    tall_table, wide_table = jobs.load_layouts(
        Inputs(spark, data_dir), Outputs.scratch(spark)
    )
    tall_cells = tall_table.versions().selectExpr("'tall' AS layout", "*")
    return tall_cells.union(wide_table.versions().selectExpr("'wide'", "*")).drop(
        "family"
    )


def tall_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a tall table of direct fares to wide rows with one entry per lead time.

    All hourly versions are written to the wide table. The result contains the latest version for
    each lead time, with the version count in ``versions``.
    """
    cells = fare_cells.wide_to_tall(
        fare_cells.build_wide_cells(_read_checked_lines(spark, data_dir))
    )
    tall_table, wide_table = _create_tall_and_wide_tables(spark)
    tall_table.put(cells)
    return fare_cells.summarize_wide_rows(
        jobs.convert_to_wide(tall_table, wide_table).versions()
    )


def wide_to_tall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a wide table of direct fares to tall cells.

    The lead time moves from the qualifier to the end of the row key. All versions are preserved.
    """
    cells = fare_cells.build_wide_cells(_read_checked_lines(spark, data_dir))
    tall_table, wide_table = _create_tall_and_wide_tables(spark)
    wide_table.put(cells)
    return jobs.convert_to_tall(wide_table, tall_table).versions().drop("family")


def route_salt_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of known routes and crawled lines across row key salts.

    Returns one row per salt. A high line count indicates a hot key range. ``unknown_lines`` counts
    lines crawled for routes that are not in the route list.
    """
    inputs = Inputs(spark, data_dir)
    lines = inputs.read("fare_lines")
    return fare_cells.compute_salt_distribution(inputs.read("flight_routes"), lines)


def fare_crawl_coverage(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Report crawl count and freshness per known route for each of the next 30 departure dates.

    A flight with no ``snapshots`` is a coverage gap. ``rowkey`` is its key in the wide table.
    """
    inputs = Inputs(spark, data_dir)
    departure_dates = date_range(day + timedelta(1), day + timedelta(30))
    lines = inputs.read("fare_lines")
    return fare_cells.compute_crawl_coverage(
        inputs.read("flight_routes"), lines, departure_dates
    )

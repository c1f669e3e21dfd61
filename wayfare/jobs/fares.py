"""Jobs that load fare lines into cell tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    regexp_replace,
    trim,
    when,
)

from wayfare.functions.fare_keys import SALT_LENGTH, table_year
from wayfare.functions.parsing import real_date
from wayfare.operators.cell_layout import RangeLayout, cell_sort_order
from wayfare.operators.cell_versions import CELL_COLUMNS
from wayfare.operators.tasks import spread
from wayfare.plans import fare_cells, fare_lines
from wayfare.plans.fare_cells import FARE_FAMILY, HOURLY_VERSIONS
from wayfare.plans.searches import normalize_routes
from wayfare.scratch import materialize
from wayfare.sources.cell_table import STORED_CELL_SCHEMA, CellTable
from wayfare.sources.files import HadoopFileSystem
from wayfare.sources.inputs import FARE_FILE_PARTITION_COLUMNS, Inputs, read_fare_file
from wayfare.sources.outputs import Outputs
from wayfare.sources.table import StagedWrite, create_empty_df

YEARLY_PREFIX = "fares_of_"
TALL_FARES = "fares_tall"
WIDE_FARES = "fares_wide"
REJECTED_LINES = "rejected_fare_lines"
PRICE_HISTORY = "price_history"

DEFAULT_REGIONS = 8
# A fare row has at most 24 hourly versions per lead time, so it always fits in a single file.
_LAYOUT = RangeLayout(whole_rows=True)
_REJECT_COLUMNS = (
    "line_id",
    "search_day",
    "search_hour",
    "kind",
    "line",
    "verdict",
    "file",
)


def get_or_create_fare_table(
    outputs: Outputs,
    name: str,
    regions: int = DEFAULT_REGIONS,
    max_versions: int | None = HOURLY_VERSIONS,
) -> CellTable:
    """Get or create a fare table, pre-split on salt boundaries so that no route spans regions."""
    num_salts = 16**SALT_LENGTH
    splits = [
        f"{num_salts * region_index // regions:0{SALT_LENGTH}x}"
        for region_index in range(1, regions)
    ]
    return outputs.cell_table(name).create([FARE_FAMILY], splits, max_versions)


def load_file(
    outputs: Outputs, path: str, search_day: date, search_hour: int, kind: str
) -> int:
    """Load one hourly JSON Lines file and return the number of lines written.

    The load is idempotent, so it is safe to retry after an interruption.
    """
    if kind.strip(" ") not in fare_lines.KINDS:
        raise ValueError(f"kind must be one of {fare_lines.KINDS}, got {kind!r}")
    if not 0 <= search_hour < HOURLY_VERSIONS:
        raise ValueError(f"the hour must be from 0 to 23, got {search_hour}")
    fs = HadoopFileSystem(outputs.spark, path)
    if not fs.is_file(path):
        raise FileNotFoundError(f"no fare file at {path}")
    lines_df = read_fare_file(outputs.spark, path, search_day, search_hour, kind)
    label = f"{search_day} {search_hour} {kind} {path} {fs.modified(path)}"
    return load_lines(lines_df, outputs, label)


def load_lines(
    lines_df: DataFrame, outputs: Outputs, label: str, load_no: int | None = None
) -> int:
    """Write valid lines to the yearly tables, quarantine the rest, and return the number written.

    Tables that already contain the load ``label`` are skipped, so a retry never shadows a newer
    load. For loads with the same ``load_no``, the highest ``line_id`` takes precedence
    regardless of load order.
    """
    return StagedLoad(lines_df, outputs, load_no).publish(label)


class StagedLoad:
    """Fare lines parsed and staged in a single pass without a shuffle, but not yet published.

    Until they are published, ``judged`` exposes the lines with their validation results and cells.
    """

    def __init__(
        self, lines_df: DataFrame, outputs: Outputs, load_no: int | None = None
    ):
        if load_no is None:
            last_load_numbers = (
                table.describe().last_load
                for table in list_yearly_tables(outputs).values()
            )
            load_no = max(last_load_numbers, default=0) + 1
        routed_df = _assign_line_targets(lines_df, load_no)
        self._outputs, self._load_no = outputs, load_no
        self._written = outputs.write_apart(routed_df, "target")
        staging_paths = [staged_write.folder for staged_write in self._written.values()]
        self.judged = outputs.spark.read.schema(
            routed_df.drop("target").schema
        ).parquet(*staging_paths)

    def publish(self, label: str) -> int:
        """Commit the staged files to their target tables and return the number of valid lines."""
        valid_count = count_if(fare_lines.is_valid())
        valid_counts_by_year = dict(
            self.judged.groupBy(F.year("search_day")).agg(valid_count).collect()
        )
        for year in sorted(
            {str(year + offset) for year in valid_counts_by_year for offset in (0, 1)}
        ):
            table = get_or_create_fare_table(self._outputs, f"{YEARLY_PREFIX}{year}")
            if year in self._written and not table.has_load(label):
                table.adopt(label, self._written[year], self._load_no)
                table.tidy()
        if staged_rejects := self._written.get(REJECTED_LINES):
            schema = self.judged.select(*_REJECT_COLUMNS).schema
            self._outputs.table(REJECTED_LINES).add(
                label, StagedWrite(staged_rejects.folder, schema)
            )
        return sum(valid_counts_by_year.values())


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate fare lines. ``file`` is null for lines read from a table."""
    source_file = (
        col("file") if "file" in lines_df.columns else lit(None).cast("string")
    )
    return fare_lines.parse_lines(lines_df.withColumn("file", source_file))


def _assign_line_targets(lines_df: DataFrame, load_no: int) -> DataFrame:
    """Convert each line to a cell or reject, with its year or the quarantine table as ``target``."""
    is_valid = fare_lines.is_valid()
    year = table_year(col("da"), col("search_day"))
    return (
        _validate_lines(lines_df)
        .select(
            *_REJECT_COLUMNS,
            *fare_cells.snapshot_cell_columns(),
            year.alias("table_year"),
            lit(load_no).cast("long").alias("load_no"),
            when(is_valid, year.cast("string"))
            .otherwise(REJECTED_LINES)
            .alias("target"),
        )
        .withColumn("line", when(~is_valid, col("line")))
        .sortWithinPartitions("target", *cell_sort_order())
    )


def export_files(inputs: Inputs, landing: str) -> None:
    """Export stored fare lines to a new directory in their original hourly layout, for replay."""
    inputs.check("fare_lines")
    line = regexp_replace(coalesce("line", lit("")), r"[\r\n]", " ")
    lines_df = inputs.read("fare_lines").withColumns(
        {"kind": trim("kind"), "line": line}
    )
    sorted_df = spread(lines_df, *FARE_FILE_PARTITION_COLUMNS).sortWithinPartitions(
        *FARE_FILE_PARTITION_COLUMNS, "line_id"
    )
    sorted_df.select(*FARE_FILE_PARTITION_COLUMNS, "line").write.partitionBy(
        *FARE_FILE_PARTITION_COLUMNS
    ).text(landing)


def price_history(outputs: Outputs, requests_df: DataFrame) -> DataFrame:
    """Look up flights (``dep, arr, da``) by key; return the latest price per kind and search day."""
    keyed_df = materialize(fare_cells.with_wide_key(requests_df))
    cells_df = _union_yearly_tables(outputs, lambda table: table.around(keyed_df))
    return fare_cells.price_history(cells_df, keyed_df)


def searched_price_history(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Publish the price history of every flight in the search log, from the yearly tables."""
    inputs.check("search_log")
    searches_df = normalize_routes(inputs.read("search_log")).withColumn(
        "da", real_date(col("pdate"))
    )
    return outputs.replace(PRICE_HISTORY, price_history(outputs, searches_df))


def list_yearly_tables(outputs: Outputs) -> dict[int, CellTable]:
    """Return the existing yearly fare tables, keyed by year."""
    tables = {
        int(name.removeprefix(YEARLY_PREFIX)): outputs.cell_table(name)
        for name in HadoopFileSystem(outputs.spark, outputs.folder).names(
            outputs.folder
        )
        if name.startswith(YEARLY_PREFIX)
    }
    return {year: table for year, table in tables.items() if table.exists()}


def read_yearly(outputs: Outputs, newest_only: bool = False) -> DataFrame:
    """Read all yearly tables' cells with ``table_year``: all hourly versions or only the latest."""
    read_cells = CellTable.newest if newest_only else CellTable.versions
    return _union_yearly_tables(outputs, read_cells).select("table_year", *CELL_COLUMNS)


def _union_yearly_tables(
    outputs: Outputs, read_cells: Callable[[CellTable], DataFrame]
) -> DataFrame:
    cells_df = create_empty_df(outputs.spark, f"{STORED_CELL_SCHEMA}, table_year int")
    for year, table in list_yearly_tables(outputs).items():
        year_df = read_cells(table).withColumn("table_year", lit(year))
        cells_df = cells_df.unionByName(year_df, allowMissingColumns=True)
    return cells_df


def validate_lines(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Quarantine invalid fare lines and return a validation report for each hourly file."""
    inputs.check("fare_lines")
    is_valid = fare_lines.is_valid()
    parsed_df = _validate_lines(inputs.read("fare_lines")).select(*_REJECT_COLUMNS)
    validated_df = materialize(
        parsed_df.withColumn("line", when(~is_valid, col("line")))
    )
    outputs.table(REJECTED_LINES).add(
        inputs.path("fare_lines"), validated_df.filter(~is_valid)
    )
    return fare_lines.build_file_report(validated_df)


def load_layouts(
    inputs: Inputs, outputs: Outputs, regions: int = DEFAULT_REGIONS
) -> tuple[CellTable, CellTable]:
    """Bulk-load the direct fares, as flight lists, into a tall and a wide table.

    The tall cells are derived from the wide table's latest load, so lines are parsed only once.
    """
    inputs.check("fare_lines")
    tall_table = get_or_create_fare_table(outputs, TALL_FARES, regions)
    wide_table = get_or_create_fare_table(outputs, WIDE_FARES, regions)
    wide_table.bulk_load(
        fare_cells.build_wide_cells(inputs.read("fare_lines"), as_flight_list=True),
        _LAYOUT,
    )
    latest_load_df = wide_table.writes().filter(
        col("load_no") == wide_table.describe().last_load
    )
    tall_table.bulk_load(fare_cells.wide_to_tall(latest_load_df), _LAYOUT, settled=True)
    return tall_table, wide_table


def convert_to_tall(wide_table: CellTable, tall_table: CellTable) -> CellTable:
    """Overwrite ``tall_table`` with the cell versions of ``wide_table``, in tall format."""
    tall_table.replace(
        fare_cells.wide_to_tall(wide_table.versions()), _LAYOUT, settled=True
    )
    return tall_table


def convert_to_wide(tall_table: CellTable, wide_table: CellTable) -> CellTable:
    """Overwrite ``wide_table`` with the cell versions of ``tall_table``, in wide format."""
    wide_table.replace(
        fare_cells.tall_to_wide(tall_table.versions()), _LAYOUT, settled=True
    )
    return wide_table

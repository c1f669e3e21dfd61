"""Streaming jobs for the hourly fare files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, trim

from wayfare.jobs import fares
from wayfare.plans.fare_cells import FLIGHT_KEY, HOURLY_VERSIONS, compute_file_stats
from wayfare.plans.fare_lines import KINDS
from wayfare.plans.fare_prices import (
    CRAWL_TIME_COLUMNS,
    drops,
    get_priced_lines,
    quotes,
)
from wayfare.scratch import Steps
from wayfare.sources.inputs import FARE_FILE_PARTITION_COLUMNS, Inputs, with_line_id
from wayfare.sources.outputs import Outputs
from wayfare.streaming.job import StreamJob
from wayfare.streaming.sinks import (
    BatchLog,
    KeyedTable,
    batches_to_merge,
    build_key_filter,
    build_range_predicate,
)


def _publish(load: fares.StagedLoad, job: StreamJob, batch_id: int) -> None:
    """Commit a batch's load, first compacting earlier batches' quarantine parts when due."""
    quarantine = job.outputs.table(fares.REJECTED_LINES)
    merge_batch_ids = batches_to_merge(batch_id, BatchLog.merge_every)
    parsed_labels = (label.rpartition(" ") for label in quarantine.current().parts)
    labels = [
        f"{name} {part_batch_id}"
        for name, _, part_batch_id in parsed_labels
        if name == job.name and int(part_batch_id) in merge_batch_ids
    ]
    if len(labels) > 1:
        quarantine.add(labels[0], quarantine.read(labels), instead_of=labels)
    load.publish(f"{job.name} {batch_id}")


class FareLoad(StreamJob):
    """Load fare lines into the yearly tables as they arrive.

    All batches share one load number, so a late file can't override a line with a higher
    ``line_id``. That load has the lowest precedence, so a manually loaded file can correct an hour.
    """

    name = "fare_load"

    def source(self) -> DataFrame:
        return self.inputs.stream("fare_lines")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        _publish(fares.StagedLoad(batch_df, self.outputs, load_no=0), self, batch_id)

    def result(self) -> DataFrame:
        return fares.read_yearly(self.outputs, newest_only=True).drop("family")


class FareFiles(StreamJob):
    """Load hourly JSON Lines files as they arrive and record per-file load statistics.

    Files are expected under ``search_day=<day>/search_hour=<hour>/kind=<kind>`` in the landing
    folder, and are rejected unless all three partition values are valid. Later batches override
    earlier ones, so a second file for the same hour acts as a correction.
    """

    name = "fare_files"

    def __init__(self, inputs: Inputs, outputs: Outputs, landing: str):
        super().__init__(inputs, outputs)
        self.landing = landing
        self.ledger = BatchLog(
            outputs.table(self.name),
            """file string, search_day date, search_hour int, kind string, accepted boolean,
               line_count bigint, written bigint, quarantined bigint, cells_this_year bigint,
               cells_next_year bigint, value_bytes bigint""",
        )

    def source(self) -> DataFrame:
        return self.inputs.stream_fare_files(self.landing).withColumn(
            "kind", trim("kind")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        file_key = ["file", *FARE_FILE_PARTITION_COLUMNS]
        is_valid_hour = (
            col("search_hour").between(0, HOURLY_VERSIONS - 1).eqNullSafe(True)
        )
        is_accepted = isnotnull("search_day") & is_valid_hour & col("kind").isin(*KINDS)
        rejected_stats = (
            batch_df.filter(~is_accepted)
            .groupBy(*file_key)
            .agg(count("*").alias("line_count"))
        )
        with Steps(batch_df.sparkSession) as steps:
            lines = with_line_id(batch_df).filter(is_accepted)
            load = fares.StagedLoad(lines, self.outputs)
            loaded_stats = steps.keep(compute_file_stats(load.judged, file_key))
            _publish(load, self, batch_id)
            file_stats = loaded_stats.unionByName(
                rejected_stats, allowMissingColumns=True
            )
            file_stats = file_stats.fillna(
                0, loaded_stats.drop(*file_key).columns
            ).withColumn("accepted", is_accepted)
            self.ledger.append(file_stats, batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()


class FareDropAlerts(StreamJob):
    """Emit an alert when a direct fare drops by at least ``percent`` between consecutive quotes.

    Late data can add or retract alerts, so each batch recomputes them for the flights it contains.
    Files with only earlier departure dates, such as those of past flights, are skipped.
    """

    name = "fare_drop_alerts"

    def __init__(self, inputs: Inputs, outputs: Outputs, percent: int = 10):
        super().__init__(inputs, outputs)
        self.percent = percent
        quote_schema = (
            "dc string, ac string, da date, search_day date, search_hour int, price int"
        )
        self.quotes = BatchLog(
            outputs.table(f"{self.name}_quotes"), f"{quote_schema}, line_id bigint"
        )
        self.alerts = KeyedTable(
            outputs.table(self.name),
            f"{quote_schema}, previous_price int",
            [*FLIGHT_KEY, *CRAWL_TIME_COLUMNS],
        )

    def source(self) -> DataFrame:
        return get_priced_lines(self.inputs.stream("fare_lines"))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_quotes = self.quotes.append(quotes(batch_df), batch_id)
        in_departure_range = build_range_predicate(new_quotes, "da")

        def filter_affected_flights(df: DataFrame) -> DataFrame:
            return df.filter(in_departure_range).transform(
                build_key_filter(new_quotes, FLIGHT_KEY)
            )

        quote_history = quotes(
            self.quotes.read(batch_id, filter_affected_flights).unionByName(new_quotes)
        )
        existing_alerts = self.alerts.read(batch_id, filter_affected_flights)
        self.alerts.exchange(
            existing_alerts, drops(quote_history, self.percent), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

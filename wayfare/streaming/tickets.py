"""Stream-stream join of order statuses and order details to produce paid tickets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from wayfare.plans.tickets import (
    TICKET_COLUMNS,
    get_recent_bookings,
    get_recent_payments,
)
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs
from wayfare.streaming.job import StreamJob
from wayfare.streaming.sinks import BatchLog


class PaidTickets(StreamJob):
    """Emit a ticket as soon as both a booking and a paid status for its order have arrived.

    Either side can arrive arbitrarily late, so the join keeps both in state indefinitely. Streaming
    joins don't handle skew automatically, so the join key is salted: an order's bookings are spread
    across ``num_salts`` salt values, and its few payments are replicated to each.
    """

    def __init__(
        self, inputs: Inputs, outputs: Outputs, run_day: date, num_salts: int = 4
    ):
        super().__init__(inputs, outputs)
        self.name = f"paid_tickets_{run_day}"
        self.run_day = run_day
        self.lanes = num_salts
        self.tickets = BatchLog(
            outputs.table(self.name),
            """order_id bigint, orderstatue string, user_id string, dep_code string,
               arr_code string, dep_time timestamp_ntz, cabin string, create_time timestamp_ntz""",
        )

    def source(self) -> DataFrame:
        details = self.inputs.stream("air_order_details")
        salted_details = details.withColumn(
            "lane", pmod("_metadata.row_index", lit(self.lanes))
        )
        payments = get_recent_payments(self.inputs.stream("air_orders"), self.run_day)
        replicated_payments = payments.selectExpr(
            "*", f"explode(sequence(0L, {self.lanes - 1}L)) AS lane"
        )
        tickets = get_recent_bookings(salted_details, self.run_day).join(
            replicated_payments, ["order_id", "lane"]
        )
        return tickets.select(*TICKET_COLUMNS)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tickets.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.tickets.read()

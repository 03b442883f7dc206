"""Streaming jobs for order lines."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from datetime import date

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockwright.operators import ledger, open_orders, projection
from stockwright.operators.joins import broadcast_if_small, union_all
from stockwright.policy import DEFAULT_POLICY, TODAY, Policy
from stockwright.session import checkpoint
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL
from stockwright.sources.tables import KeyedTable, StreamTable
from stockwright.streaming.copies import deduplicate_locally
from stockwright.streaming.job import StreamJob

# Number of salt values per order in the join key. Cannot be changed for an existing checkpoint.
ORDER_SALTS = 8


class OpenDemand(StreamJob):
    """Joins unpicked sales lines to their orders, regardless of which arrives first.

    Open lines and future orders are buffered in the state of a stream-stream join, so each batch
    looks up only its own orders.
    """

    SCHEMA = (
        "order_line_id bigint, order_id bigint, stock_item_id bigint, "
        "quantity bigint, inventory_impact_date date"
    )

    @property
    def table(self) -> StreamTable:
        return StreamTable(self.spark, f"{self.folder}/demand", self.SCHEMA)

    def start(
        self, lines: DataFrame, orders: DataFrame, today: date = TODAY
    ) -> StreamingQuery:
        line_id_col = "order_line_id"
        unpicked_lines = deduplicate_locally(
            open_orders.get_unpicked_lines(lines), line_id_col
        ).withColumn("salt", F.pmod(F.hash(line_id_col), F.lit(ORDER_SALTS)))
        future_orders = open_orders.get_orders_due_after(orders, today).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(ORDER_SALTS - 1)))
        )
        matched_df = (
            unpicked_lines.join(future_orders, ["order_id", "salt"])
            .drop("salt")
            .dropDuplicates([line_id_col])
        )
        return self._start_stateful(matched_df, self.table, self.table.append, "append")

    def read(self) -> DataFrame:
        return self.table.read()


class ShortageWatch(StreamJob):
    """Maintains projected item shortages from streams of sales and purchase lines.

    Each item's daily net quantity is held in keyed state. Only the items in a batch are recomputed.
    """

    @property
    def table(self) -> KeyedTable:
        schema = (
            "stock_item_id bigint, first_short_date date, recovery_date date, "
            "lowest_balance bigint, lowest_date date, final_balance bigint"
        )
        return KeyedTable(self.spark, f"{self.folder}/shortages", schema, [ITEM_ID_COL])

    def start(self, data: Dataset, policy: Policy = DEFAULT_POLICY) -> StreamingQuery:
        """Start the query. In `data`, sales and purchase lines are streams; other tables are static."""
        on_hand = ledger.on_hand_changes(data.stock_holdings, policy)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._adaptive(batch_df) as adaptive_df:
                flows = checkpoint(
                    adaptive_df.withColumn("order_type", F.lit(ledger.PURCHASE))
                )
            affected_ids = broadcast_if_small(flows.select(ITEM_ID_COL).distinct())
            changes = union_all(
                [flows, on_hand.join(affected_ids, ITEM_ID_COL, "semi")]
            )
            items = data.stock_items.join(affected_ids, ITEM_ID_COL, "semi")
            self.table.replace(
                affected_ids,
                projection.find_shortages_from_changes(changes, items, policy),
                batch_id,
            )

        self.table.initialise(
            projection.find_shortages_from_changes(on_hand, data.stock_items, policy)
        )
        flows = _accumulate_net_flows(ledger.open_changes(data, policy), policy.today)
        return self._start_stateful(flows, self.table, write_batch, "update")

    def read(self) -> DataFrame:
        return self.table.read()


def _accumulate_net_flows(changes: DataFrame, today: date) -> DataFrame:
    """Emit the daily net quantities of each item in a batch, accumulated over all batches so far.

    Rows are pre-aggregated in each task, so the number of days bounds a hot key's shuffle and state.
    """

    def sum_by_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by([ITEM_ID_COL, "day"])
                .aggregate([("net", "sum")])
            )
            yield from sums.rename_columns({"net_sum": "net"}).to_batches()

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        net_by_day = Counter(dict(zip(*state.get, strict=True)) if state.exists else {})
        for pdf in pdfs:
            for day, quantity in zip(
                pdf["day"].tolist(), pdf["net"].tolist(), strict=True
            ):
                net_by_day[day] += quantity
        state.update((list(net_by_day), list(net_by_day.values())))
        yield pd.DataFrame(
            {
                ITEM_ID_COL: key[0],
                "day": list(net_by_day),
                "net": list(net_by_day.values()),
            }
        )

    epoch_day = F.unix_date(F.greatest("inventory_impact_date", F.lit(today))).cast(
        "bigint"
    )
    flows = changes.select(
        ITEM_ID_COL, epoch_day.alias("day"), F.zeroifnull("quantity").alias("net")
    )
    output_schema = f"{ITEM_ID_COL} bigint, day bigint, net bigint"
    state_schema = "days array<int>, net array<bigint>"
    return (
        flows.mapInArrow(sum_by_day, output_schema)
        .groupBy(ITEM_ID_COL)
        .applyInPandasWithState(
            update_state,
            output_schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            ITEM_ID_COL,
            "date_from_unix_date(day) AS inventory_impact_date",
            "net AS quantity",
        )
    )

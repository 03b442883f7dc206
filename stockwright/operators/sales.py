"""ABC classification, backlog, cycle times and shipment reconciliation for sales orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.dates import date_range, format_month
from stockwright.functions.quantities import total, total_value
from stockwright.operators.joins import join_lookup, union_all
from stockwright.operators.movements import MOVEMENT_ID_COL
from stockwright.operators.scan import RunningSum, Total, row_position, scan
from stockwright.partitioning import repartition_by_row_count
from stockwright.session import checkpoint, checkpoint_and_count
from stockwright.sources.layout import (
    INVOICES,
    ITEM_ID_COL,
    SALES_LINES,
    SALES_ORDERS,
    STOCK_MOVEMENTS,
)

PICKING_COMPLETED_COL = "picking_completed_when"
BACKLOG_METRICS = ("open_lines", "open_units", "open_orders", "overdue_lines")


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items by picked revenue and classify each by the revenue share of those ranked above."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    is_picked = F.isnotnull(ITEM_ID_COL) & forms.timestamp.fits(PICKING_COMPLETED_COL)
    item_revenue = (
        SALES_LINES.read_once(lines.where(is_picked), lines.count())
        .where((quantity > 0) & (price > 0))
        .groupBy(ITEM_ID_COL)
        .agg(total_value(quantity, price).alias("revenue"))
    )
    ranked = scan(
        item_revenue.withColumn("highest_first", -F.col("revenue")),
        [],
        ["highest_first", ITEM_ID_COL],
        position=row_position(),
        cumulative_revenue=RunningSum("revenue"),
        all_revenue=Total("revenue"),
    )
    scaled_preceding_revenue = (F.col("cumulative_revenue") - F.col("revenue")) * 100
    abc_class = (
        F.when(scaled_preceding_revenue < F.col("all_revenue") * a_percent, "A")
        .when(scaled_preceding_revenue < F.col("all_revenue") * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        ITEM_ID_COL,
        "revenue",
        "position",
        "cumulative_revenue",
        abc_class.alias("abc_class"),
    )


def compute_backlog_history(
    lines: DataFrame, orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the lines, units and orders awaiting picking on each day of the date range.

    Each backlog interval emits a positive delta on its start date and a negative delta on its end
    date, so the cost is independent of interval length.
    """
    open_end_date = F.date_add(F.lit(end_date), 1)
    pick_date = F.when(forms.is_open(PICKING_COMPLETED_COL), open_end_date).otherwise(
        forms.timestamp_date(PICKING_COMPLETED_COL)
    )
    is_last_pick = F.col("picked") == F.max("picked").over(
        Window.partitionBy("order_id")
    )
    backlog_intervals = (
        SALES_LINES.read_once(lines.withColumn("picked", pick_date))
        .where(F.isnotnull("picked"))
        .groupBy("order_id", "picked")
        .agg(F.count("*").alias("lines"), total("quantity").alias("units"))
        .withColumn("orders", is_last_pick.cast("bigint"))
        .join(SALES_ORDERS.read(orders).where(F.isnotnull("order_date")), "order_id")
    )

    def build_interval_deltas(
        interval_start: Column, **metric_cols: str
    ) -> list[Column]:
        def build_delta(day: Column, sign: int) -> Column:
            values = {
                name: sign * F.col(column) for name, column in metric_cols.items()
            }
            fields = (
                values.get(name, F.lit(0)).alias(name) for name in BACKLOG_METRICS
            )
            return F.when(
                interval_start < F.col("picked"), F.struct(day.alias("day"), *fields)
            )

        return [build_delta(interval_start, 1), build_delta(F.col("picked"), -1)]

    due_date = F.col("expected_delivery_date")
    overdue_start = F.when(
        due_date.isNotNull(), F.greatest("order_date", F.date_add(due_date, 1))
    )
    deltas = F.array(
        *build_interval_deltas(
            F.col("order_date"),
            open_lines="lines",
            open_units="units",
            open_orders="orders",
        ),
        *build_interval_deltas(overdue_start, overdue_lines="lines"),
    )
    date_spine = lines.sparkSession.tvf.explode(date_range(start_date, end_date)).toDF(
        "day"
    )
    daily_deltas = (
        union_all([backlog_intervals.select(F.inline(deltas)), date_spine])
        .where(F.col("day") <= end_date)
        .groupBy(F.greatest("day", F.lit(start_date)).alias("day"))
        .agg(*(F.sum(name).alias(f"{name}_change") for name in BACKLOG_METRICS))
    )
    running_sums = {name: RunningSum(f"{name}_change") for name in BACKLOG_METRICS}
    return scan(daily_deltas, [], ["day"], **running_sums).select(
        "day", *BACKLOG_METRICS
    )


def compute_cycle_times(
    orders: DataFrame, lines: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute picked and invoiced order counts and mean cycle times in days per order month."""
    pick_dates = (
        lines.select(
            "order_id", forms.timestamp_date(PICKING_COMPLETED_COL).alias("day")
        )
        .groupBy("order_id")
        .agg(F.when(F.count("day") == F.count("*"), F.max("day")).alias("picked"))
    )
    invoice_dates = (
        INVOICES.read(invoices)
        .groupBy("order_id")
        .agg(F.min("invoice_date").alias("invoiced"))
    )
    return (
        SALES_ORDERS.read(orders)
        .where(F.isnotnull("order_date"))
        .join(pick_dates, "order_id", "left")
        .join(invoice_dates, "order_id", "left")
        .groupBy(format_month(F.col("order_date")).alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count("picked").alias("picked_count"),
            F.count("invoiced").alias("invoiced_count"),
            F.count_if(F.isnotnull("picked") & F.isnull("invoiced")).alias(
                "picked_not_invoiced"
            ),
            F.avg(F.datediff("picked", "order_date")).alias("mean_days_to_pick"),
            F.avg(F.datediff("invoiced", "order_date")).alias("mean_days_to_invoice"),
        )
    )


def find_shipment_mismatches(
    lines: DataFrame, orders: DataFrame, invoices: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return order-item pairs whose picked units do not reconcile with shipped units.

    Stock issues are matched to orders by invoice ID; an ID shared by several orders maps to the
    lowest order ID. Unmatched issues are reported by customer and item as `untraced`, so every
    issue is either reconciled or reported. Picked units without an issue are `no_invoice` if the
    order has no invoice or its customer has untraced issues for the item, since they may have
    shipped. Otherwise they are `not_shipped` or `short_shipped`. Duplicate records count once.
    """
    line_count = lines.count()
    invoice_count = invoices.count()
    movement_count = movements.count()
    invoice_lookup = (
        repartition_by_row_count(invoices, invoice_count, "invoice_id")
        .groupBy("invoice_id")
        .agg(F.min("order_id").alias("order_id"))
    )
    picked_lines = SALES_LINES.read_once(
        lines.where(forms.timestamp.fits(PICKING_COMPLETED_COL)), line_count
    ).select("order_id", ITEM_ID_COL, F.col("quantity").alias("picked"))
    stock_issues = (
        STOCK_MOVEMENTS.read_once(
            movements.where(F.isnotnull("customer_id")), movement_count
        )
        .where("quantity < 0")
        .select(
            MOVEMENT_ID_COL,
            "invoice_id",
            "customer_id",
            ITEM_ID_COL,
            (-F.col("quantity")).alias("shipped"),
        )
    )
    shipments = join_lookup(
        stock_issues, invoice_lookup, "invoice_id", MOVEMENT_ID_COL
    ).withColumn("customer_id", F.when(F.isnull("order_id"), F.col("customer_id")))
    picked_units = F.col("picked_units")
    shipped_units = F.col("shipped_units")
    picks_and_shipments = union_all(
        [picked_lines.where("picked > 0 AND order_id IS NOT NULL"), shipments]
    )
    group_keys = ("order_id", "customer_id", ITEM_ID_COL)
    mismatches, mismatch_count = checkpoint_and_count(
        repartition_by_row_count(
            picks_and_shipments, line_count + movement_count, *group_keys
        )
        .groupBy(*group_keys)
        .agg(
            total("picked").alias("picked_units"),
            total("shipped").alias("shipped_units"),
        )
        .where(picked_units != shipped_units)
    )

    untraced = mismatches.where(F.isnull("order_id"))
    untraced_keys = untraced.select(
        "customer_id", ITEM_ID_COL, F.lit(True).alias("in_doubt")
    )
    status = (
        F.when(picked_units == 0, "not_picked")
        .when(shipped_units > picked_units, "over_shipped")
        .when(F.isnull("count") | F.col("in_doubt"), "no_invoice")
        .when(shipped_units == 0, "not_shipped")
        .otherwise("short_shipped")
    )
    join_input_count = mismatch_count + orders.count() + invoice_count

    def repartition_by_order(df: DataFrame) -> DataFrame:
        # Force a sort-merge join: order IDs compress so well that Spark would broadcast millions.
        return repartition_by_row_count(
            df.where(F.isnotnull("order_id")), join_input_count, "order_id"
        ).hint("merge")

    traced = (
        repartition_by_order(mismatches.drop("customer_id"))
        .join(
            repartition_by_order(orders.select("order_id", "customer_id")),
            "order_id",
            "left",
        )
        .join(
            repartition_by_order(invoice_lookup).groupBy("order_id").count(),
            "order_id",
            "left",
        )
        .join(untraced_keys, ["customer_id", ITEM_ID_COL], "left")
        .select(*mismatches.columns, status.alias("status"))
    )
    return traced.unionByName(untraced.withColumn("status", F.lit("untraced")))

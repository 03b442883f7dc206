"""Predict receipt delays for purchase order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.quantities import clamp_non_negative, lead_time_days
from stockwright.operators.joins import join_summary
from stockwright.operators.purchasing import join_lines_with_orders
from stockwright.operators.quantiles import MEDIAN, compute_exact_quantiles
from stockwright.session import checkpoint
from stockwright.sources.layout import ITEM_ID_COL, PURCHASE_LINES

# Number of received lines at which a supplier's median and the global median have equal weight.
PRIOR_LINES = 2


def forecast_delays(
    lines: DataFrame, orders: DataFrame, items: DataFrame, cutoff: date
) -> DataFrame:
    """Return the predicted and actual delay for each line ordered on or after `cutoff`.

    The median minimises absolute error, so the model uses each supplier's median delay on lines
    ordered and received before the cutoff, shrunk towards the global median for small samples.
    Orders without a supplier fall back to the item's default supplier. An expected delivery date
    before the order date cannot be met, so the days from that date to the end of the item's lead
    time are added to the prediction.
    """
    catalogue = items.select(
        ITEM_ID_COL, F.col("supplier_id").alias("usual_supplier"), lead_time_days()
    )
    backdated_days = F.datediff("order_date", "expected_delivery_date")
    gap_days = F.when(
        backdated_days > 0, backdated_days + clamp_non_negative("lead_time_days")
    ).otherwise(0)
    examples = checkpoint(
        join_lines_with_orders(lines, orders)
        .where(backdated_days.isNotNull())
        .join(catalogue, ITEM_ID_COL, "left")
        .select(
            PURCHASE_LINES.key,
            "supplier_id",
            F.coalesce("supplier_id", "usual_supplier").alias("delivered_by"),
            gap_days.alias("gap"),
            F.datediff("last_receipt_date", "expected_delivery_date").alias(
                "actual_delay"
            ),
            (F.col("order_date") < cutoff).alias("ordered_before"),
            (F.col("last_receipt_date") < cutoff).alias("received_before"),
        )
    )
    supplier_delay_counts = (
        examples.where("ordered_before AND received_before")
        .groupBy("delivered_by", (F.col("actual_delay") - F.col("gap")).alias("delay"))
        .count()
    )
    global_delay_counts = supplier_delay_counts.groupBy("delay").agg(
        F.sum("count").alias("count")
    )
    global_median = (
        compute_exact_quantiles(
            global_delay_counts, [], "delay", median=MEDIAN
        ).first()["median"]
        or 0
    )
    supplier_weight = F.col("count") / (F.col("count") + PRIOR_LINES)
    supplier_effects = compute_exact_quantiles(
        supplier_delay_counts, ["delivered_by"], "delay", median=MEDIAN
    ).select(
        "delivered_by",
        (supplier_weight * (F.col("median") - global_median)).alias("habit"),
    )
    predicted_delay = F.col("gap") + global_median + F.zeroifnull("habit")
    holdout = examples.where("NOT ordered_before")
    return join_summary(holdout, supplier_effects, "delivered_by", "left").select(
        PURCHASE_LINES.key,
        "supplier_id",
        predicted_delay.alias("predicted_delay"),
        "actual_delay",
    )

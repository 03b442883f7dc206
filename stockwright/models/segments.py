"""Seasonal demand segmentation of stock items."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.quantities import total
from stockwright.session import checkpoint_and_count
from stockwright.sources.layout import ITEM_ID_COL


def demand_segments(
    issues: DataFrame, year: int, num_segments: int = 5, min_issues: int = 12
) -> DataFrame:
    """Cluster items with k-means on each month's share of their units issued in `year`."""
    monthly_units = [
        total(F.when(F.month("day") == month, F.col("units"))) for month in range(1, 13)
    ]
    items, item_count = checkpoint_and_count(
        issues.where(F.year("day") == year)
        .groupBy(ITEM_ID_COL)
        .agg(
            F.count("*").alias("issues"),
            F.sum("units").alias("year_units"),
            F.array(*monthly_units).alias("months"),
        )
        .where(F.col("issues") >= min_issues)
    )
    if item_count:
        monthly_shares = F.transform(
            "months", lambda units: units / F.col("year_units")
        )
        profiles = items.withColumn("features", array_to_vector(monthly_shares))
        # Unlike the block solver, the row solver handles fewer than k distinct feature vectors.
        k_means = KMeans(k=num_segments, maxIter=100, tol=1e-3, seed=0, solver="row")
        items = k_means.fit(profiles).setPredictionCol("segment").transform(profiles)
    else:
        items = items.withColumn("segment", F.lit(0))
    peak_month = F.array_position("months", F.array_max("months")).cast("int")
    return items.select(
        ITEM_ID_COL, "year_units", peak_month.alias("peak_month"), "segment"
    )

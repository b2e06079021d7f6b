"""Incremental town route totals, with each census delivery merged exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.operators.flows import TOWNS, filter_reasons, routed_moves
from regionflow.operators.towns import DESTINATION, ORIGIN
from regionflow.sources.keyed_table import KeyedTable
from regionflow.workspace import materialize

_ROUTE_SCHEMA = f"""
    {ORIGIN} bigint, {DESTINATION} bigint, migrants bigint, records bigint,
    first_received date, last_received date, last_change bigint
"""


def open_town_routes(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Open the route totals table. Its ``batches`` are the dates of the applied deliveries."""
    return KeyedTable(
        spark, f"{out_dir}/town_routes", _ROUTE_SCHEMA, [ORIGIN, DESTINATION]
    )


def merge_deliveries(records: DataFrame, out_dir: str) -> DataFrame:
    """Merge pending deliveries (one per ``received_on``) in chronological order."""
    table = open_town_routes(records.sparkSession, out_dir)
    with_delivery = records.withColumn("delivery", F.col("received_on").cast("string"))
    pending = with_delivery.where(~F.col("delivery").isin(table.batches))
    deliveries = sorted(
        row.delivery for row in pending.select("delivery").distinct().collect()
    )

    # Aggregate all pending deliveries by route in one pass; each merge reads only its partition.
    increments = materialize(_delivery_totals(pending), partition_by="delivery")
    for delivery in deliveries:
        batch = increments.where(F.col("delivery") == delivery).drop("delivery")
        table.merge(delivery, batch, _combine_routes)
    return table.read()


def _delivery_totals(records: DataFrame) -> DataFrame:
    routes = routed_moves(filter_reasons(records), TOWNS).groupBy(
        "delivery", ORIGIN, DESTINATION
    )
    return routes.agg(
        total("persons").alias("migrants"),
        F.count("*").alias("records"),
        F.min("received_on").alias("first_received"),
        F.max("received_on").alias("last_received"),
        total("persons").alias("last_change"),
    )


def _combine_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy(ORIGIN, DESTINATION).agg(
        F.sum("migrants").alias("migrants"),
        F.sum("records").alias("records"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.max_by("last_change", "last_received").alias("last_change"),
    )

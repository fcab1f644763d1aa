"""Sales lines that wait for their product.

Lines and products arrive as streams of their own, in any order.  A line whose
product is unknown is stored as waiting and comes back once the product arrives.
How long it waited is judged by the times in the rows, so the same rows get the
same verdicts however they are cut into batches.  A stream-stream join would need a
watermark to give up on a line, and would then lose what comes after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dimflow.operators.joins import lookup_join
from dimflow.operators.merge import BatchTable
from dimflow.sources.warehouse import path_exists

LONGEST_WAIT_DAYS = 180


def judged(lines: DataFrame, products: DataFrame, longest_wait_days: int = LONGEST_WAIT_DAYS) -> DataFrame:
    """Each line with ``status`` and ``released_at``.

    ``accepted``: its product was there when the line was last changed.  ``released``:
    it came at most ``longest_wait_days`` later.  ``quarantined``: it came later still.
    ``waiting``: it is not in ``products`` (``ProductKey, StartDate``, one row per product).
    """
    known = products.select("ProductKey", F.col("StartDate").alias("_since"), F.lit(True).alias("_known"))
    changed, since = F.col("ModifiedDate"), F.col("_since")
    status = (
        F.when(F.col("_known").isNull(), "waiting")
        .when(since <= changed, "accepted")
        .when(since <= changed + F.make_interval(days=F.lit(longest_wait_days)), "released")
        .otherwise("quarantined")
    )
    released_at = F.when(F.col("status").isin("accepted", "released"), F.greatest(changed, since))
    joined = lookup_join(lines, known, "ProductKey", "left").withColumn("status", status)
    return joined.select(*lines.columns, "status", released_at.alias("released_at"))


def known_products(spark: SparkSession, root: str) -> BatchTable:
    """The products that have arrived, with their earliest start."""
    return BatchTable(spark, f"{root}/products", ["ProductKey"], lambda rows: rows.groupBy("ProductKey").agg(F.min("StartDate").alias("StartDate")))


def _stored(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("basePath", f"{root}/lines").parquet(f"{root}/lines")


def start_release(
    lines: DataFrame, products: DataFrame, root: str, checkpoint: str, longest_wait_days: int = LONGEST_WAIT_DAYS
) -> StreamingQuery:
    """Judge all arrived lines by all arrived products, under ``root``, and stop.

    A batch replaces its own lines when it is repeated after a stop, and is finished
    once its products are stored.  Lines that waited are read again only when new
    products arrive.
    """
    spark = lines.sparkSession
    table = known_products(spark, root)
    product = products.select("ProductKey", "StartDate")
    both = lines.select(F.struct("*").alias("line"), F.lit(None).cast(product.schema).alias("product")).unionByName(
        product.select(F.lit(None).cast(lines.schema).alias("line"), F.struct("*").alias("product"))
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        if table.next_batch() > batch_id:
            return
        arrived = table.combine(batch.where("product IS NOT NULL").select("product.*"))
        known = table.read() if table.parts() else arrived.limit(0)
        new = arrived.join(known, "ProductKey", "left_anti").persist()
        result = judged(batch.where("line IS NOT NULL").select("line.*"), known.unionByName(new), longest_wait_days)
        if path_exists(spark, f"{root}/lines") and not new.isEmpty():
            schema = StructType([*result.schema.fields]).add("batch_id", "long")
            waited = _stored(spark, root, schema).where((F.col("status") == "waiting") & (F.col("batch_id") < batch_id))
            back = judged(waited.select(*lines.columns), new, longest_wait_days).where("status <> 'waiting'")
            result = result.unionByName(back)
        result.write.mode("overwrite").partitionBy("status").parquet(f"{root}/lines/batch_id={batch_id}")
        table.add(new, combined=True)
        new.unpersist()

    return both.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and released lines, all columns unchanged, with ``status`` and ``released_at``."""
    return _stored(spark, root).where(F.col("status").isin("accepted", "released")).drop("batch_id")


def read_quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose product came too late or has not come at all."""
    lines = _stored(spark, root).drop("batch_id")
    waiting = lines.where("status = 'waiting'").join(known_products(spark, root).read(), "ProductKey", "left_anti")
    return lines.where("status = 'quarantined'").unionByName(waiting.select(*lines.columns).withColumn("status", F.lit("quarantined")))

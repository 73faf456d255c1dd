"""Reading corpus tables and drawing the bounded, repeatable samples that models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id written as text. A null id
    is in no fold."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_by_class(docs: DataFrame, classes: DataFrame, per_class: int,
                    values: list | None = None, extra: tuple[str, ...] = ()) -> list:
    """Rows ``(text, label, *extra)`` of at most ``per_class`` documents of each class.

    ``classes`` holds ``(doc_id, label)``. The documents are those whose ids hash lowest, so the
    sample is the same in every run. Ids are chosen first: only the texts of the sample leave
    the executors.

    With ``values``, each is looked for in a pass of its own. Without, one pass serves all classes,
    however many there are; ``per_class`` must then be small (Spark keeps up to 1,000 rows of a class
    in each map task, and shuffles whole classes beyond that).
    """
    chosen = None
    if values is None:
        lowest = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = (classes.withColumn("_rank", F.row_number().over(lowest))
                  .where(F.col("_rank") <= per_class).drop("_rank"))
    for value in values or ():
        part = (classes.where(F.col("label") == F.lit(value))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = part if chosen is None else chosen.unionByName(part)
    # at most per_class ids for each class, which is what makes this broadcast safe
    rows = (docs.select("doc_id", "text", *extra).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id"))
    return sorted(rows.select("text", "label", *extra, "doc_id").collect(),
                  key=lambda r: r["doc_id"])

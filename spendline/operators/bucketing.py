"""Bucketing of document tables by order, so that repeated queries avoid a shuffle."""

from functools import partial

from pyspark.sql import DataFrame

from spendline.concurrency import run_in_parallel
from spendline.operators.skew import hot_keys, shuffle_partitions
from spendline.sources.readers import Documents
from spendline.sources.schemas import ORDER_KEY


def bucket_documents(docs: Documents, base_path: str, prefix: str) -> Documents:
    """Save the documents under ``base_path`` as new bucketed catalog tables ``<prefix>_<table>``.

    Joins and aggregations by order on the returned tables need no shuffle. A table with a hot order
    key is written unbucketed, because a single task would have to read that order's bucket.
    """
    spark = docs.ekko.sparkSession
    n_buckets = shuffle_partitions(spark)

    def save_table(name: str, df: DataFrame) -> DataFrame:
        writer = df.write
        if hot_keys(df, ORDER_KEY, nulls=True) is None:
            writer = df.repartition(n_buckets, "ebeln").write.bucketBy(
                n_buckets, "ebeln"
            )
        writer.saveAsTable(
            f"{prefix}_{name}", "parquet", path=f"{base_path}/{prefix}_{name}"
        )
        return spark.table(f"{prefix}_{name}")

    tables = docs._asdict().items()
    return Documents(
        *run_in_parallel(spark, [partial(save_table, *table) for table in tables])
    )

"""Tables written once to shared storage and read by several later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citegraph.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The copy ends the lineage, survives lost executors and is computed
    once, however many steps read it. Hadoop deletes the folder, which is
    new and belongs to this run alone, when the session's JVM ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)

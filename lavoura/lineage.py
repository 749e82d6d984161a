"""Cutting lineage: results that later steps read again without recomputing."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from lavoura.session import fresh_folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later rounds do not recompute its whole plan.

    With a checkpoint folder configured on the cluster the rows are
    written there (a reliable checkpoint that survives executor loss);
    otherwise they are kept in memory and on disk, and a lost block is
    recomputed from the lineage.
    """
    spark = df.sparkSession
    has_dir = bool(spark.conf.get("spark.checkpoint.dir", None)) or bool(
        spark.sparkContext.getCheckpointDir())
    if has_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared storage and read it back.

    Unlike a checkpoint the files are compressed and columnar, so steps that
    need a few columns read only those. The files outlive any executor.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

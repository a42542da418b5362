"""Training data preparation for MLlib's iterative algorithms."""

from pyspark.sql import DataFrame

from quadrel.workspace import materialize


def repartition_deterministically(
    df: DataFrame, key: str, n_partitions: int | None = None
) -> DataFrame:
    """Repartition by ``key``, sort within partitions and checkpoint. Defaults to one partition per core.

    MLlib seeds its sampling per partition. This layout makes a seeded fit reproducible across file layouts,
    and across clusters if ``n_partitions`` is set. Recovering from executor loss only rereads the checkpoint.
    """
    n_partitions = n_partitions or df.sparkSession.sparkContext.defaultParallelism
    return materialize(df.repartition(n_partitions, key).sortWithinPartitions(key))

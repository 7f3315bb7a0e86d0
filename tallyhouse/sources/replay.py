"""Replay an archived table as incoming files, to test a stream or rebuild its tables."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.files import Folder, create_staging_folder


def replay_in_order(
    df: DataFrame, order: Column, landing: Folder, num_batches: int
) -> Iterator[int]:
    """Publish rows unchanged to the landing folder as Parquet files, one batch per iteration.

    Batches are of similar size and ordered by the numeric expression ``order``, with nulls last.
    """
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    row_count, upper_bounds = df.agg(
        F.count("*"), F.percentile_approx(order, percentiles, 100)
    ).first()
    boundaries = (upper_bounds or [])[:-1]
    batch_id_col = sum(
        (F.coalesce(order > bound, F.lit(True)).cast("int") for bound in boundaries),
        F.lit(0),
    )
    # Write at least one file per core for each batch so that it is read in parallel.
    rows_per_file = math.ceil(
        row_count / num_batches / df.sparkSession.sparkContext.defaultParallelism
    )
    writer = df.withColumn("wave", batch_id_col).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    with create_staging_folder(landing) as staging:
        writer.partitionBy("wave").parquet(staging / "files")
        for batch_id in range(num_batches):
            if staging.has(f"files/wave={batch_id}"):
                landing.rename(
                    f"{staging.name}/files/wave={batch_id}", f"wave-{batch_id:06d}"
                )
                yield batch_id

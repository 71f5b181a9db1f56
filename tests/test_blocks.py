import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from deckloom.ml.arrays import as_blocks
from deckloom.operators.blocks import split_skewed_blocks, stream_past
from deckloom.session import overridden


def test_streamed_rows_join_all_build_rows_in_block_and_skewed_block_is_split(spark):
    def append_block_total(build_table, batches):
        for batch in batches:
            yield batch.append_column(
                "total", pa.repeat(sum(build_table["id"].to_pylist()), len(batch))
            )

    build_df = spark.range(300).selectExpr("id", "id % 20 AS block").where("block != 7")
    streamed_df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 3, id % 25) AS block"
    )
    block_by_id = {
        row_id: 3 if row_id % 2 == 0 else row_id % 25 for row_id in range(6000)
    }
    expected = [
        (row_id, sum(range(block, 300, 20)))
        for row_id, block in block_by_id.items()
        if block != 7 and block < 20
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}):
        joined_df = stream_past(
            *split_skewed_blocks(build_df, streamed_df, F.col("id")),
            append_block_total,
            "id long, total long"
        )
        rows = sorted(joined_df.withColumn("task", F.spark_partition_id()).collect())
    assert [row[:2] for row in rows] == expected
    assert np.bincount([row.task for row in rows]).max() < 1.6 * len(rows) / 8


def test_updated_blocks_are_recomputed_after_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr("deckloom.ml.arrays._ADVANCES_PER_CHECKPOINT", 2)
    with as_blocks(spark.range(10, numPartitions=2)) as blocks:
        for doublings in range(1, 4):
            blocks.advance(lambda block: {"id": 2 * block["id"]})
            assert blocks.sum(lambda block: block["id"].sum()) == 45 * 2**doublings
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        assert blocks.sum(lambda block: block["id"].sum()) == 45 * 8

"""State partitions of a stream over a stored table follow the table's size, so that a task's share stays bounded."""

from pyspark.sql import functions as F

from panelfeed.session import default_state_partitions
from panelfeed.streaming.readings import running_totals


def test_state_partitions_follow_the_input_up_to_a_limit(spark):
    cores = spark.sparkContext.defaultParallelism
    assert default_state_partitions(spark) == default_state_partitions(spark, 10_000_000) == cores
    assert default_state_partitions(spark, 400_000_000) * 8 * 1024 * 1024 >= 400_000_000
    assert 100 <= default_state_partitions(spark, 10**12) < 100 + cores


def test_running_totals_write_one_file_per_date(spark, tmp_path):
    # Rows made up for the test: 24 hours of four dates in 20 zones.
    rows = spark.range(1920).repartition(8).select(
        F.concat(F.lit("Z"), F.col("id") % 20).alias("zone"), F.timestamp_seconds(F.floor(F.col("id") / 20) * 3600).alias("hour"), F.lit(1.0).alias("total"))
    running_totals(f"{tmp_path}/result", ["zone", "hour"], "hour", ["total"])(rows, 0)
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1920
    assert len(list(tmp_path.glob("result-parts/**/*.parquet"))) == len(list(tmp_path.glob("result/**/*.parquet"))) == 4

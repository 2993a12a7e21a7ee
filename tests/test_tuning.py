"""Session sizing follows the input volume."""

from basecamp.plans import tuning


def test_partitions_grow_with_input():
    small = tuning.scale_settings(10 << 20)
    large = tuning.scale_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == tuning.MIN_SHUFFLE_PARTITIONS
    assert int(large["spark.sql.shuffle.partitions"]) == 3 * (100 << 40) // tuning.TARGET_PARTITION_BYTES
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_input_bytes_counts_the_landing_folder(spark, sf_small):
    assert tuning.input_bytes(spark, sf_small) > 0

import os

from corral.streaming.feed_stream import read_feed_stream, run_to_end, stream_clean_outcomes


def test_single_file_named_by_uri(spark, data_root, scratch):
    path = f"file://{os.path.join(data_root, 'odd', 'outcome_feed.parquet')}"
    run_to_end(stream_clean_outcomes(read_feed_stream(spark, path), f"{scratch}/out", f"{scratch}/chk"))
    assert spark.read.parquet(f"{scratch}/out").count() == spark.read.parquet(path).count()

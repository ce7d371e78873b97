"""Streams in which nobody plays a song."""

import pytest
from data_folders import data_dir

from tunestar import jobs


@pytest.mark.parametrize("job", [jobs.stream_daily_plays, jobs.stream_songplays])
def test_stream_without_plays_gives_no_rows(spark, tmp_path, job):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/play_log.parquet").where("page = 'Home'").write.parquet(f"{tmp_path}/play_log.parquet")
    spark.read.parquet(f"{source}/song_catalog.parquet").write.parquet(f"{tmp_path}/song_catalog.parquet")
    assert job(spark, str(tmp_path)).count() == 0

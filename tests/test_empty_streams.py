"""Streams over folders that hold no file yet end with an empty result."""

from tessera.streaming import fiscal, friends


def test_streams_without_files(spark, sf01, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    feed = spark.read.parquet(f"{sf01}/fiscal_docs.parquet").schema
    totals = fiscal.taxpayer_running_totals_stream(spark, str(source), feed, str(tmp_path / "totals"))
    documents = fiscal.fiscal_docs_stream_dedup(spark, str(source), feed, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    pairs = friends.common_friends_stream(spark, str(source), str(tmp_path / "pairs"))
    assert totals.columns == ["inn", "receipts", "total"] and documents.columns == fiscal.STORED_COLUMNS
    assert totals.count() == documents.count() == pairs.count() == 0

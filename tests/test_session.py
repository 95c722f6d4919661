"""Storage locations derived from the session settings."""

from __future__ import annotations

from factorpanel.session import checkpoint_dir, checkpoint_root, source_tag, stored_location, stream_checkpoint_location, warehouse_dir


def test_locations_follow_the_session(spark):
    assert stored_location(spark, "model.db", "series").startswith(warehouse_dir(spark).rstrip("/"))
    assert checkpoint_dir(spark)
    assert checkpoint_root(spark)
    assert stream_checkpoint_location("feed", "store-a").startswith("store-a/")


def test_stream_checkpoints_belong_to_one_store():
    a = stream_checkpoint_location("/data/observations.parquet", "/wh/store-a")
    b = stream_checkpoint_location("/data/observations.parquet", "/wh/store-b")
    assert a != b
    assert a == stream_checkpoint_location("/data/observations.parquet", "/wh/store-a")


def test_source_tag_is_stable_and_ignores_trailing_slash():
    assert source_tag("/data/feed/") == source_tag("/data/feed")
    assert len(source_tag("/data/feed")) == 12

"""Stored tables and CSV exports: versions, atomic replacement, missing inputs, round trips."""

import pytest

from churnlens.sources.files import write_csv
from churnlens.sources.store import Store
from churnlens.sources.tables import MissingInputError, read_export_csv, read_table


def test_store_replaces_and_reads_its_own_table(spark, tmp_path):
    store = Store(spark, str(tmp_path / "s"))
    assert not store.exists("t")
    store.write("t", spark.range(5))
    # Replacing a table from its own current version works: the new version is a new folder.
    store.write("t", store.read("t").filter("id % 2 = 0"))
    assert sorted(r.id for r in store.read("t").collect()) == [0, 2, 4]
    store.write("t", spark.range(1), version="batch-1")
    assert store.path("t").endswith("/batch-1")


def test_missing_inputs_name_what_is_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="subscribers"):
        read_table(spark, str(tmp_path), "subscribers").collect()
    with pytest.raises(MissingInputError, match="run the feature job first"):
        Store(spark, str(tmp_path)).read("features", produced_by="feature")


def test_csv_round_trip_keeps_nulls_and_text(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "subscriber_feed").drop("as_of", "received_at", "source_file", "record_id")
    path = str(tmp_path / "export")
    write_csv(feed, path)
    back = read_export_csv(spark, path)
    assert back.count() == feed.count()
    left = sorted((tuple(r) for r in feed.collect()), key=str)
    right = sorted((tuple(r) for r in back.collect()), key=str)
    mismatches = [(a, b) for a, b in zip(left, right) if a != b]
    # CSV cannot tell an empty text from a missing one; everything else round-trips.
    for a, b in mismatches:
        assert [x if x != "" else None for x in a] == [y if y != "" else None for y in b]

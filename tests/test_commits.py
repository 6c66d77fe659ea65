"""Tests for append-only and keyed tables: upserts, failed writes, compaction and change feeds."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.awkward_data import make_edge_case_tables
from tests.support import days_ago, collect_sorted_rows
from tradehouse.operators.ranking import latest_per_key
from tradehouse.plans import loads
from tradehouse.schemas import EVENT, LONG, TEXT, schema
from tradehouse.sources import filesystem
from tradehouse.sources.commits import KeyedTable, day_commit
from tradehouse.sources.inputs import seed_table
from tradehouse.streaming.warehouse import EventTables, store_by_arrival_day

TABLE_SCHEMA = schema(id=LONG, version=LONG, value=TEXT)


@pytest.fixture
def rows(spark):
    return lambda *values: seed_table(spark, values, TABLE_SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows) -> KeyedTable:
    keyed_table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"], ["version"])
    keyed_table.upsert_with_feed(1, rows((1, 5, "a"), (2, 5, "b"), (2, 4, "outdated")))
    return keyed_table


@pytest.fixture
def crash_before_markers(monkeypatch):
    def fail(*_):
        raise OSError("lost the connection")

    return lambda: monkeypatch.setattr(filesystem, "write_marker", fail)


def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_commit(table, rows):
    table.upsert(2, rows((1, 4, "older"), (2, 5, None), (3, None, "c")))
    assert collect_sorted_rows(table.read()) == [
        (1, 5, "a"),
        (2, 5, None),
        (3, None, "c"),
    ]
    assert collect_sorted_rows(table.read(before=2)) == [(1, 5, "a"), (2, 5, "b")]


def test_repeated_commit_is_noop(table, rows):
    table.upsert_with_feed(1, rows((1, 9, "ignored")))
    assert collect_sorted_rows(table.read()) == [(1, 5, "a"), (2, 5, "b")]
    assert (table.incoming().count(), table.feed.read().count()) == (3, 2)


def test_upsert_fails_on_null_key(table, rows):
    with pytest.raises(Exception, match="id must not be null"):
        table.upsert(2, rows((3, 1, "c"), (None, 1, "d")))
    assert table.read().count() == 2


def test_interrupted_write_is_not_visible_until_retried(
    table, rows, crash_before_markers, monkeypatch
):
    crash_before_markers()
    with pytest.raises(OSError):
        table.upsert(2, rows((1, 6, "half written")))
    with pytest.raises(OSError):
        table.compact()
    assert collect_sorted_rows(table.read(), "value") == [("a",), ("b",)]
    assert table.retired_paths() == []

    monkeypatch.undo()
    table.upsert(2, rows((1, 6, "whole")))
    assert collect_sorted_rows(table.incoming(after=1)) == [("+I", 1, 6, "whole", 2)]


def test_change_feed_contains_only_applied_changes(table, rows):
    table.upsert_with_feed(
        2, rows((1, 4, "older"), (2, 6, "x"), (2, 7, "y"), (3, 1, "c"))
    )
    assert collect_sorted_rows(table.feed.read([2]).drop("commit_no")) == [
        ("+I", 3, 1, "c"),
        ("+U", 2, 7, "y"),
        ("-U", 2, 5, "b"),
    ]


def test_clear_resets_table_state(table, rows):
    table.clear()
    assert table.read().count() == 0
    table.upsert(table.last_commit() + 1, rows((1, 1, "new")))
    assert collect_sorted_rows(table.read()) == [(1, 1, "new")]


def test_compaction_preserves_rows_and_retires_compacted_commits(
    spark, inputs, tmp_path
):
    table = EventTables(spark, str(tmp_path)).raw
    records = inputs(**make_edge_case_tables(seed=4)).topic().read()
    cutoff = day_commit(days_ago(6))
    store_by_arrival_day(table, records)
    expected = collect_sorted_rows(table.read())

    for _ in range(2):
        table.compact(before=cutoff)
        store_by_arrival_day(table, records)
        assert collect_sorted_rows(table.read()) == expected
        assert len(table.snapshots.commits()) == 1

    retained_commits = table.log.commits(after=cutoff - 1)
    assert len(table.log.commits()) > len(retained_commits) > 0
    for path in map(Path, table.retired_paths()):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert table.log.commits() == retained_commits
    assert collect_sorted_rows(table.read()) == expected


def test_compaction_retains_state_before_latest_commit(table, rows):
    table.compact()
    assert table.retired_paths() == []
    table.upsert(2, rows((3, 1, "c")))
    table.compact()
    assert table.retired_paths() == table.log.paths_of([1])


def test_replaying_load_changelog_rebuilds_table(spark, inputs, tmp_path):
    source = inputs(**make_edge_case_tables(seed=5))
    table = loads.current_events_table(spark, str(tmp_path))
    for _ in range(2):
        loads.upsert_loads(table, source.events(), source.event_loads(), with_feed=True)

    rows_by_key = {
        row[0]: row for row in collect_sorted_rows(source.events(), *EVENT.names)
    }
    for load_date in loads.load_dates(source.event_loads()):
        changelog = loads.read_load_changelog(table, load_date)
        for row_image in collect_sorted_rows(
            changelog.where("row_kind = '-U'"), *EVENT.names
        ):
            assert rows_by_key.pop(row_image[0]) == row_image
        for row_image in collect_sorted_rows(
            changelog.where("row_kind != '-U'"), *EVENT.names
        ):
            assert rows_by_key.setdefault(row_image[0], row_image) is row_image
    assert sorted(rows_by_key.values()) == collect_sorted_rows(
        table.read(), *EVENT.names
    )


def test_sku_merge_is_order_independent_and_idempotent(spark, inputs, tmp_path):
    source = inputs(**make_edge_case_tables(seed=6))
    table = loads.current_skus_table(spark, str(tmp_path))
    extracts = source.sku_loads()
    load_dates = loads.load_dates(extracts)
    for load_date in [*reversed(load_dates), load_dates[1]]:
        loads.merge_versions(
            table, source.skus(), extracts.where(col("load_date") == load_date)
        )
    versions = source.skus().unionByName(extracts, allowMissingColumns=True)
    latest_versions = latest_per_key(versions, ["sku_id"], ["updated_at", "load_date"])
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(latest_versions)

"""Tests for long-running streaming jobs: incremental processing costs and changing inputs."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from tests.support import (
    PERIOD,
    append_batches,
    make_dataframe,
    make_order_line,
    make_product,
    collect_sorted_rows,
    session_settings,
    make_topic_records,
)
from tradehouse.schemas import LONG, SOURCE_SKU, schema
from tradehouse.sources import commits, filesystem
from tradehouse.sources.commits import KeyedTable, SummingTable
from tradehouse.sources.streams import Stream
from tradehouse.sources.topic import FolderTopic
from tradehouse.sources.views import create_view
from tradehouse.streaming import aggregates, job, reports
from tradehouse.streaming.warehouse import EventTables

TABLE_SCHEMA = schema(id=LONG, value=LONG)


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, f"{tmp_path}/log", files_per_batch=1)


def make_range_df(spark, start: int, end: int, value: int = 0):
    return spark.range(start, end, numPartitions=1).withColumn("value", lit(value))


def sum_plan_metric(df, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over plan nodes whose names start with ``node_prefix``."""
    df.collect()

    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_lookup_with_old_key_scans_bounded_rows_as_table_grows(spark, tmp_path):
    def count_scanned_rows(num_rows: int) -> int:
        table = KeyedTable(spark, f"{tmp_path}/{num_rows}", TABLE_SCHEMA, ["id"])
        table.start_from(make_range_df(spark, 0, num_rows))
        lookup_keys = make_range_df(spark, num_rows - 100, num_rows).union(
            make_range_df(spark, 7, 8)
        )
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            matches = table.lookup(lookup_keys, before=1)
            assert matches.count() == 101
            return sum_plan_metric(matches, "Scan parquet", "numOutputRows")

    assert (
        max(count_scanned_rows(50_000), count_scanned_rows(500_000))
        <= 3 * commits.ROWS_PER_PARQUET_PAGE
    )


@pytest.mark.parametrize(
    "limit", ["10m", "-1"], ids=["keys broadcast", "too many keys"]
)
def test_read_after_small_commit_does_not_shuffle_snapshot(spark, tmp_path, limit):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"])
    table.start_from(make_range_df(spark, 0, 5000))
    table.upsert(1, make_range_df(spark, 4998, 5001, value=1))
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": limit,
    }
    with session_settings(spark, conf):
        assert sum_plan_metric(table.read(), "Exchange", "shuffleRecordsWritten") == 5
        assert collect_sorted_rows(table.read()) == [
            (key, int(key >= 4998)) for key in range(5001)
        ]


@pytest.mark.parametrize("kind", [KeyedTable, SummingTable])
def test_incremental_compaction_does_not_rewrite_large_layer(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), TABLE_SCHEMA, ["id"])
    table.start_from(make_range_df(spark, 0, 20_000, value=1))
    for commit_no in range(1, 6):
        table.upsert(commit_no, make_range_df(spark, 0, 2, value=commit_no))
        table.fold_recent(min_commits=2)
    assert table.snapshots.read([4]).count() == 2
    assert table.snapshots.folder_of(2) in table.retired_paths()
    assert table.snapshots.folder_of(0) not in table.retired_paths()
    expected_value = 5 if kind is KeyedTable else 16
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (1, 19_998),
        (expected_value, 2),
    ]


def test_view_reflects_commits_compactions_and_resets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"])
    create_view(table, "followed", temporary=True)
    steps = [
        lambda: None,
        lambda: table.start_from(make_range_df(spark, 0, 5000)),
        lambda: table.upsert(1, make_range_df(spark, 4999, 5001, value=1)),
        lambda: table.fold_recent(min_commits=1),
        lambda: make_range_df(spark, 0, 1, value=9).write.parquet(
            table.log.folder_of(50)
        ),
        table.clear,
        lambda: table.upsert(
            table.last_commit() + 1, make_range_df(spark, 0, 1, value=2)
        ),
    ]
    for step in steps:
        step()
        assert collect_sorted_rows(
            spark.sql("SELECT * FROM followed")
        ) == collect_sorted_rows(table.read())


def test_only_latest_commit_marker_pages_are_listed(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"])
    for commit_no in (1, 1001, 2001):
        table.upsert(commit_no, make_range_df(spark, 0, 1, value=commit_no))
    table.compact()
    listed_paths = []
    list_names = filesystem.list_names
    monkeypatch.setattr(
        filesystem,
        "list_names",
        lambda *args: listed_paths.append(args[1]) or list_names(*args),
    )
    assert (table.last_commit(), collect_sorted_rows(table.read())) == (
        2001,
        [(0, 2001)],
    )
    assert {path[-6:] for path in listed_paths if "page=" in path} == {"page=2"}


def test_event_tables_compact_automatically(spark, topic, tmp_path, monkeypatch):
    monkeypatch.setattr(job, "COMMITS_PER_SNAPSHOT", 2)
    append_batches(
        topic, *(make_topic_records([make_order_line()], offset) for offset in range(3))
    )
    tables = EventTables(spark, str(tmp_path)).drain(
        topic.stream(), f"{tmp_path}/progress"
    )
    assert [table.snapshots.commits() for table in tables.tables] == [[2], [2]]
    assert tables.read().count() == 3


@pytest.mark.parametrize("kind", [aggregates.UserDaySummary, reports.RollingReport])
def test_replayed_events_do_not_grow_state(spark, topic, tmp_path, kind):
    event = make_order_line()
    append_batches(topic, *(make_topic_records([event], offset) for offset in range(3)))
    query = kind(spark, str(tmp_path)).start(
        topic.stream(), f"{tmp_path}/progress", interval=None
    )
    query.awaitTermination()
    state_sizes = [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]
    assert state_sizes == [state_sizes[0]] * 3


def test_side_output_keeps_same_offset_from_different_partitions(
    spark, topic, tmp_path
):
    append_batches(
        topic, make_topic_records([make_order_line(age=9), make_order_line(age=9)])
    )
    overrides = {
        "partition_no": col("record_offset"),
        "record_offset": lit(0).cast(LONG),
    }
    source = Stream(lambda: topic.stream().open().withColumns(overrides))
    report = reports.ClosedDaysReport(spark, str(tmp_path)).drain(
        source, f"{tmp_path}/progress"
    )
    assert collect_sorted_rows(
        report.set_aside.read(), "partition_no", "record_offset"
    ) == [(0, 0), (1, 0)]


@pytest.mark.parametrize(
    ("kind", "column", "broadcast_limit", "expected"),
    [
        (
            reports.CategoryReport,
            "category_name",
            "10m",
            [("new", "10.00"), ("old", "10.00")],
        ),
        (
            reports.CategoryReport,
            "category_name",
            "-1",
            [("new", "10.00"), ("old", "10.00")],
        ),
        (aggregates.TopSkus, "sku_name", "10m", [("new", "20.00")]),
    ],
)
def test_running_query_picks_up_overwritten_dimension(
    spark, topic, tmp_path, kind, column, broadcast_limit, expected
):
    def overwrite_sku_and_publish_order(name: str, offset: int) -> None:
        skus = make_dataframe(
            spark, [make_product(name=name, category=name)], SOURCE_SKU
        )
        skus.write.parquet(f"{tmp_path}/skus", mode="overwrite")
        append_batches(topic, make_topic_records([make_order_line()], offset))

    overwrite_sku_and_publish_order("old", offset=0)
    streaming_job = kind(
        spark, str(tmp_path), PERIOD, spark.read.parquet(f"{tmp_path}/skus")
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        query = streaming_job.start(
            topic.stream(), f"{tmp_path}/progress", "100 milliseconds"
        )
        try:
            query.processAllAvailable()
            overwrite_sku_and_publish_order("new", offset=1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert (
        collect_sorted_rows(
            streaming_job.read().where("recent_days = 1"), column, "order_total_amount"
        )
        == expected
    )


def test_sku_absent_from_batch_ranks_first_when_top_sku_total_drops(
    spark, topic, tmp_path
):
    sales = make_topic_records(
        [
            make_order_line(sku=1, total="30.00"),
            make_order_line(sku=2),
            make_order_line(sku=1, total="-25.00"),
        ]
    )
    append_batches(topic, sales[:2], sales[2:])
    top_skus = aggregates.TopSkus(
        spark, str(tmp_path), PERIOD, make_dataframe(spark, [], SOURCE_SKU), top=1
    )
    top_skus.drain(topic.stream(), f"{tmp_path}/progress")
    assert collect_sorted_rows(top_skus.read(), "sku_id") == [(2,)] * 3


def test_large_micro_batch_write_uses_bounded_tasks_per_core(spark, topic, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    partition_sizes = []
    num_rows = 8 * num_cores * job.MIN_ROWS_PER_TASK

    class FanOutJob(EventTables):
        def plan(self, source):
            numbers = explode(sequence(lit(1), col("record_offset") + num_rows))
            return source.select(numbers.alias("number")).repartition(
                8 * num_cores, "number"
            )

        def write(self, batch, commit_no):
            partition_counts = batch.groupBy(spark_partition_id()).count()
            partition_sizes.extend(size for _, size in partition_counts.collect())

    append_batches(topic, make_topic_records([make_order_line()]))
    FanOutJob(spark, str(tmp_path)).drain(topic.stream(), f"{tmp_path}/checkpoint")
    assert sum(partition_sizes) == num_rows
    assert num_cores <= len(partition_sizes) <= 3 * num_cores

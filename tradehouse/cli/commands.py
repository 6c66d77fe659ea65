"""Handlers for the CLI subcommands."""

from pyspark.sql import DataFrame

from tradehouse.cli.invocation import Invocation
from tradehouse.cli.live_jobs import LIVE_JOBS, open_source
from tradehouse.operators.quality import check_file_metrics, validate_event_files
from tradehouse.plans import loads, nightly
from tradehouse.plans.acceptance import reconcile_until_converged
from tradehouse.plans.backfill import (
    backfill_report,
    backfill_sketches,
    backfill_user_summary,
)
from tradehouse.plans.freshness import check_sink_freshness
from tradehouse.plans.publishing import publish_events
from tradehouse.plans.repair import repair_live_events
from tradehouse.queries.catalog import all_queries
from tradehouse.session import materialize
from tradehouse.sources.json_lines import export_events
from tradehouse.streaming.corrections import EventFeed
from tradehouse.streaming.warehouse import (
    lake_tables,
    register_live_tables,
    serving_table,
)

MAX_PRINTED_FILES = 100


class CheckFailed(Exception):
    """Raised when a command runs to completion but the data fails a check."""


def _print_rows(df: DataFrame) -> int:
    """Print every row, fetching one partition at a time, and return the row count."""
    row_count = 0
    for row in df.toLocalIterator():
        print(" ".join(f"{name}={value}" for name, value in row.asDict().items()))
        row_count += 1
    return row_count


def _report_rejected_files(
    call: Invocation, failures: DataFrame, manifest: DataFrame
) -> int:
    """Print the first rejected files, write all to ``--output`` if set, and return the count."""
    file_names = manifest.select("file_id", "file_name")
    rejected = materialize(file_names.join(failures.drop("passed"), "file_id", "right"))
    if output := call.optional("output"):
        rejected.write.parquet(output)
    total = rejected.count()
    if omitted := total - _print_rows(
        rejected.orderBy("file_id").limit(MAX_PRINTED_FILES)
    ):
        print(f"... and {omitted} more; --output has all of them")
    return total


def _deliver(call: Invocation, result: DataFrame) -> None:
    if output := call.optional("output"):
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def sync(call: Invocation) -> None:
    """Overwrite the raw events and the SKU dimension from the business tables."""
    call.offline().sync(call.business())


def build(call: Invocation) -> None:
    """Rebuild every batch layer and the report."""
    warehouse = call.offline()
    report = warehouse.rebuild(call.business(), call.required("anchor"))
    if call.optional("register"):
        warehouse.register()
    _print_rows(report.orderBy("recent_days"))


def refresh(call: Invocation) -> None:
    """Apply one daily extract to the batch layers, and add the previous day's report."""
    warehouse = call.offline()
    nightly.apply_load(
        warehouse, call.inputs().event_loads(), call.required("load_date")
    )
    if call.optional("register"):
        warehouse.register()


def load(call: Invocation) -> None:
    """Update the delivered events, current events and SKU version tables."""
    inputs, root = call.inputs(), call.offline().root
    events = (inputs.events(), inputs.event_loads())
    skus = (inputs.skus(), inputs.sku_loads())
    loads.append_loads(loads.delivered_events_table(call.spark, root), *events)
    loads.upsert_loads(
        loads.current_events_table(call.spark, root), *events, with_feed=True
    )
    loads.merge_versions(loads.current_skus_table(call.spark, root), *skus)
    loads.write_sku_history(*skus, root)


def backfill(call: Invocation) -> None:
    """Backfill the report, user summary and sketches for every day of the stored events."""
    warehouse = call.offline()
    events = warehouse.events.read()
    backfill_report(events, warehouse.root, warehouse.ranges)
    backfill_sketches(events, warehouse.root)
    if multi_day_ranges := [days for days in warehouse.ranges if days > 1]:
        backfill_user_summary(events, warehouse.root, multi_day_ranges)


def export(call: Invocation) -> None:
    """Write the business events as JSON-lines files."""
    export_events(call.business().events(), call.required("output"))


def validate(call: Invocation) -> None:
    """List invalid event files, and fail if there are any."""
    lines, manifest = call.delivery()
    failures = validate_event_files(lines, manifest).where("NOT passed")
    if rejected_count := _report_rejected_files(call, failures, manifest):
        raise CheckFailed(f"{rejected_count} event files did not pass validation")


def publish(call: Invocation) -> None:
    """Overwrite the event log with the files that pass validation, and list the rejected ones."""
    lines, manifest = call.delivery()
    _report_rejected_files(
        call, publish_events(lines, manifest, call.topic()), manifest
    )


def stream(call: Invocation) -> None:
    """Run a streaming job, resuming from its checkpoint unless the event log was republished."""
    job = LIVE_JOBS[call.required("job")](call)
    if call.optional("reset"):
        job.reset()
    interval = None if call.optional("once") else call.required("interval")
    job.start(
        open_source(job, call), call.required("checkpoint"), interval
    ).awaitTermination()


def show(call: Invocation) -> None:
    """Show the first rows of a streaming job's table, or write all rows to a new directory."""
    _deliver(call, LIVE_JOBS[call.required("job")](call).read())


def compact(call: Invocation) -> None:
    """Compact the commits of a streaming job's tables, and list the obsolete paths."""
    job_name = call.required("job")
    if job_name == "warehouse":
        tables = lake_tables(call.spark, call.realtime_root()).values()
    else:
        tables = LIVE_JOBS[job_name](call).tables
    for table in tables:
        table.compact()
        for path in table.retired_paths():
            print(path)


def reconcile(call: Invocation) -> None:
    """Compare the stored batch and streaming reports, and fail unless every range matches."""
    *_, result = reconcile_until_converged(
        call.both_paths().verdict,
        attempts=call.required("attempts"),
        pause_seconds=call.required("pause"),
    )
    print(*result.lines, sep="\n")
    if not result.passed:
        raise CheckFailed("; ".join(result.failures))


def repair(call: Invocation) -> None:
    """Mend the corrected events from the business table; --checkpoint is that of their report."""
    feed = EventFeed(call.spark, call.realtime_root())
    checkpoint = call.required("checkpoint")
    _deliver(
        call,
        repair_live_events(call.business().events(), feed, call.period(), checkpoint),
    )


def sql(call: Invocation) -> None:
    """Register the stored batch and streaming tables, and run one SQL statement on them."""
    root = call.realtime_root()
    serving = serving_table(call.spark, call.serving().get("serving_root") or root)
    call.offline().register()
    register_live_tables([*lake_tables(call.spark, root).values(), serving])
    _deliver(call, call.spark.sql(call.required("statement")))


def check_sinks(call: Invocation) -> None:
    """Fail unless every lake table has received data since the given time."""
    tables = lake_tables(call.spark, call.realtime_root())
    freshness = check_sink_freshness(tables, call.required("since"))
    if stale_count := _print_rows(freshness.where("NOT is_fresh")):
        raise CheckFailed(f"{stale_count} lake tables are stale or missing")


def check_metrics(call: Invocation) -> None:
    """Fail unless the event files produce the same metrics as the business table."""
    lines, _ = call.delivery()
    comparison = check_file_metrics(lines, call.business().events(), call.period())
    if mismatch_count := _print_rows(comparison.where("NOT is_match").drop("is_match")):
        raise CheckFailed(f"{mismatch_count} metrics differ from their expected values")


def accept(call: Invocation) -> None:
    """Run batch and streaming end to end; fail unless they match and all tables were written."""
    topic = call.topic() if call.optional("topic") else None
    result = call.both_paths().run_acceptance(
        call.business(), *call.delivery(), call.required("reset"), topic
    )
    range_results = result.collect()
    print(*(row.report_line for row in range_results), sep="\n")
    if not any(row.accepted for row in range_results):
        raise CheckFailed("the run was not accepted")


def query(call: Invocation) -> None:
    """Run a predefined query, and show its first rows or write all rows to a new directory."""
    _deliver(
        call, all_queries()[call.required("name")](call.spark, call.required("source"))
    )

"""Expose keyed tables as SQL views that always reflect the latest commit."""

from tradehouse.operators.columns import empty_dataframe
from tradehouse.sources import filesystem
from tradehouse.sources.commits import NO_COMMIT, KeyedTable

# Spark re-resolves the paths in a view definition on every query, picking up new commit markers.
_CURRENT_ROWS = """
WITH state AS (
    SELECT (SELECT coalesce(max(bigint(value)), {never}) FROM text.{resets}) AS cleared,
           (SELECT max(CAST(split(value, ',') AS array<bigint>)) FROM text.{snapshots}) AS layers
), later AS (
    SELECT collect_list(bigint(value)) AS commits FROM text.{commits}
    WHERE bigint(value) > (SELECT greatest(cleared, layers[0]) FROM state)
), versions AS (
    SELECT * FROM parquet.{snapshot_rows}
    WHERE array_contains((SELECT IF(layers[0] > cleared, layers, NULL) FROM state), commit_no)
    UNION ALL
    SELECT * FROM parquet.{commit_rows} WHERE array_contains((SELECT commits FROM later), commit_no)
), aged AS (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {newest_first}) AS age FROM versions
)
SELECT {columns} FROM aged WHERE age = 1
"""


def create_view(table: KeyedTable, name: str, temporary: bool = False) -> None:
    """Register a table without deletes as the view ``name``, even before its first commit."""
    spark = table.spark
    filesystem.make_folder(spark, table.resets)
    for commit_log in (table.log, table.snapshots):
        filesystem.make_folder(spark, commit_log.markers)
        # Write an empty partition that is never committed so Spark can infer the schema.
        empty_dataframe(spark, table.schema).write.mode("ignore").parquet(
            commit_log.folder_of(NO_COMMIT)
        )
    paths = {
        "resets": table.resets,
        "snapshots": table.snapshots.markers,
        "snapshot_rows": table.snapshots.data,
        "commits": table.log.markers,
        "commit_rows": table.log.data,
    }
    query = _CURRENT_ROWS.format(
        never=NO_COMMIT,
        columns=", ".join(map(_quoted, table.schema.names)),
        keys=", ".join(map(_quoted, table.keys)),
        newest_first=", ".join(
            f"{_quoted(col_name)} DESC" for col_name in [*table.version, "commit_no"]
        ),
        **{
            placeholder: _quoted(filesystem.qualify_path(spark, path))
            for placeholder, path in paths.items()
        },
    )
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {'.'.join(map(_quoted, name.split('.')))} AS {query}"
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

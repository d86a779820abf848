"""Read an ingest job's output folder as the landed table used by reports, audits and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.plans.joins import join_lookup
from tillstream.schema import FROM_SINK_NAMES, LINE_COLUMNS, SINK_SCHEMA
from tillstream.storage import PathLike, SharedPath

# Each compaction writes to its own folder, with an index mapping rows to their original locations.
COMPACTED_PREFIX = "compacted-"
ORIGINS_FOLDER = "_origins"
_ORIGINS_SCHEMA = "file_no int, first_row bigint, row_count bigint, hour_folder string, file_name string"

_COMPACTED_FOLDER_PATTERN = rf"(.*/{COMPACTED_PREFIX}[0-9a-f]{{32}})/"
IS_COMPACTED = f"(path RLIKE '{_COMPACTED_FOLDER_PATTERN}')"

_LANDING_PATH_PATTERN = r".*/(\d{4}-\d\d-\d\d--\d\d)/(.+)"
_BLOCK_ROWS = 256


def landing_location_exprs(path_col: str) -> tuple[str, str]:
    """Return SQL expressions for a path's `hour_folder` (`unknown` if absent) and its `file_name` within it."""
    hour_expr, name_expr = (
        f"nullif(regexp_extract({path_col}, r'{_LANDING_PATH_PATTERN}', {group}), '')"
        for group in (1, 2)
    )
    return (
        f"nvl({hour_expr}, 'unknown') AS hour_folder",
        f"nvl({name_expr}, substring_index({path_col}, '/', -1)) AS file_name",
    )


def _with_original_locations(
    compacted_df: DataFrame, origins_df: DataFrame
) -> DataFrame:
    """Look up each compacted row's original location, binning row ranges by block to limit the search."""
    compaction_expr = (
        f"regexp_extract(path, '{_COMPACTED_FOLDER_PATTERN}') AS compaction"
    )
    blocks_expr = f"explode(sequence(first_row DIV {_BLOCK_ROWS}, (first_row + row_count - 1) DIV {_BLOCK_ROWS})) AS block"
    join_keys = ["compaction", "file_no", "block"]
    row_ranges = origins_df.selectExpr("*", compaction_expr, blocks_expr).groupBy(
        *join_keys
    )
    row_ranges = row_ranges.agg(
        expr("collect_list(struct(first_row, hour_folder, file_name)) AS runs")
    )
    file_no_expr = (
        r"try_cast(regexp_extract(path, r'/part-(\d+)[^/]*$') AS INT) AS file_no"
    )
    keyed_df = compacted_df.selectExpr(
        "*", compaction_expr, file_no_expr, f"row DIV {_BLOCK_ROWS} AS block"
    )
    joined_df = join_lookup(keyed_df, row_ranges, join_keys, "left")
    matching_range_expr = "array_max(filter(runs, run -> run.first_row <= row)) AS run"
    return joined_df.selectExpr(*LINE_COLUMNS, matching_range_expr).selectExpr(
        *LINE_COLUMNS,
        "nvl(run.hour_folder, 'unknown') AS hour_folder",
        "nvl(run.file_name, 'unknown') AS file_name",
    )


def read_landed(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read lines from the committed files under a folder, with their original `hour_folder` and `file_name`.

    Both values are preserved across compaction. Files that were never in an hour folder get the hour `unknown`.
    """
    folder = SharedPath(spark, folder)
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path"
    sink_df = (
        spark.read.schema(SINK_SCHEMA)
        .parquet(folder.pattern, recursiveFileLookup=True, pathGlobFilter="part-*")
        .where("NOT contains(_metadata.file_name, '.inprogress')")
    )

    def select_rows(condition: str) -> DataFrame:
        filtered_df = sink_df.where(condition).selectExpr(
            "*", path_expr, "_metadata.row_index AS row"
        )
        return filtered_df.withColumnsRenamed(FROM_SINK_NAMES)

    index_folders = [
        folder / f"{name}/{ORIGINS_FOLDER}"
        for name in folder.names()
        if name.startswith(COMPACTED_PREFIX)
    ]
    index_globs = [
        f"{index_folder.pattern}/*"
        for index_folder in index_folders
        if index_folder.exists()
    ]
    is_indexed = (
        f"_metadata.file_path RLIKE '{_COMPACTED_FOLDER_PATTERN}'"
        if index_globs
        else "false"
    )
    landed_df = select_rows(f"NOT {is_indexed}").selectExpr(
        *LINE_COLUMNS, *landing_location_exprs("path")
    )
    if not index_globs:
        return landed_df
    origins_df = (
        spark.read.schema(_ORIGINS_SCHEMA)
        .parquet(*index_globs)
        .selectExpr("*", path_expr)
    )
    return landed_df.union(
        _with_original_locations(select_rows(is_indexed), origins_df)
    )

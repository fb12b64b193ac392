"""Read, filter and repartition landed files, represented as rows with the file table schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.folders import Folder
from wattloom.functions.parsing import to_day

TASKS_SETTING = "spark.wattloom.parsing.tasks"

_PATH_HASH_BITS = 30
_REPARTITIONED_METADATA = {"dealt_out": True}

Regions = Sequence[str] | None


def select_files(
    files_df: DataFrame, dataset: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Select the files of one dataset that were downloaded for the given date range."""
    return days.select(files_df.filter(F.col("dataset") == dataset))


def filter_by_regions(files_df: DataFrame, regions: Regions) -> DataFrame:
    """Filter files by region. If `regions` is None, return all files, including those without a region."""
    return (
        files_df if regions is None else files_df.filter(F.col("region").isin(*regions))
    )


def get_latest_files(files_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest download for each key, determined by `file_id` without reading file content."""
    latest_ids_df = files_df.groupBy(*key_cols).agg(F.max("file_id").alias("file_id"))
    return files_df.join(latest_ids_df.select("file_id"), "file_id", "left_semi")


def repartition_for_parsing(files_df: DataFrame) -> DataFrame:
    """Repartition files evenly before parsing, which costs far more than the shuffle.

    Set `spark.wattloom.parsing.tasks` to 0 to skip the shuffle. This suits tables where the selected files
    are already evenly distributed across many input splits.
    """
    is_repartitioned = any(
        field.metadata == _REPARTITIONED_METADATA for field in files_df.schema
    )
    is_shuffle_disabled = files_df.sparkSession.conf.get(TASKS_SETTING, None) == "0"
    return (
        files_df
        if is_repartitioned or is_shuffle_disabled
        else repartition_evenly(files_df, "content")
    )


def repartition_evenly(df: DataFrame, payload_col: str) -> DataFrame:
    """Hash-partition by all columns except the payload, using the configured task count or one partition per core."""
    spark = df.sparkSession
    num_partitions = (
        int(spark.conf.get(TASKS_SETTING, "0")) or spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *df.drop(payload_col).columns)


def mark_repartitioned(files_df: DataFrame) -> DataFrame:
    """Mark files as repartitioned before their content was read, so `repartition_for_parsing` skips the shuffle."""
    return files_df.withMetadata("content", _REPARTITIONED_METADATA)


def read_download_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read files stored as `<root>/<dataset>/<yyyyMMdd>[/<region>]/<name>` into the file table schema.

    `file_id` combines the modification time in seconds with a hash of the path, so it is stable across
    reads and greater for later downloads. `find_misplaced_downloads` lists the skipped files.
    """
    files_df, relative_path = _scan_download_folder(spark, root)
    parts = F.split(relative_path, "/")
    tie_breaker = F.pmod(F.xxhash64(relative_path), F.lit(2**_PATH_HASH_BITS))
    return files_df.filter(_parse_folder_date(relative_path).isNotNull()).select(
        (
            F.shiftleft(F.unix_seconds("modificationTime"), _PATH_HASH_BITS)
            + tie_breaker
        ).alias("file_id"),
        F.get(parts, 0).alias("dataset"),
        _parse_folder_date(relative_path).alias("for_day"),
        F.when(F.size(parts) == 4, F.get(parts, 2)).alias("region"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        "content",
    )


def find_misplaced_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative `path` of each file that is at an unexpected depth or has an invalid date folder."""
    files_df, relative_path = _scan_download_folder(spark, root)
    return files_df.filter(_parse_folder_date(relative_path).isNull()).select(
        relative_path.alias("path")
    )


def _scan_download_folder(spark: SparkSession, root: str) -> tuple[DataFrame, Column]:
    root = Folder(spark, root).uri
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    # Filters on columns derived from `_metadata` prune files without opening them; filters on `path` do not.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return files_df, F.substr(path, F.lit(len(root) + 2))


def _parse_folder_date(relative_path: Column) -> Column:
    parts = F.split(relative_path, "/")
    return F.when(F.size(parts).between(3, 4), to_day(F.get(parts, 1), "yyyyMMdd"))

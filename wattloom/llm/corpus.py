"""Corpus table schemas and DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.session import Stage, settings, staged, staging

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# In Spark regexes, whitespace matches only the space character and the range from tab to carriage return.
WORD_PATTERN = r"\S+"

# Bytes of input text per output file of a staging table.
TEXT_BYTES_PER_FILE = 128 << 20

_BITMAP_WORDS = 2**22
_BROADCAST_KEYS = 100_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping the row whose text sorts last.

    The ids are checked for duplicates first to avoid shuffling the text when they are already unique.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if not docs.groupBy("doc_id").count().filter("count > 1").count():
        return docs
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = packed.groupBy("doc_id").agg(
        F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    )
    return staged(deduplicated.select("row.*"))


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `excluded_ids`.

    A bounded-size bitmap prefilter lets most rows skip the shuffle; only possible matches go through the anti join.
    """
    flagged = with_bitmap_match(
        docs.select("doc_id", F.struct("*").alias("row")), excluded_ids, "doc_id"
    )
    false_positives = flagged.filter("is_suspect").join(
        excluded_ids, "doc_id", "left_anti"
    )
    return flagged.filter("NOT is_suspect").unionByName(false_positives).select("row.*")


def with_bitmap_match(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Add `is_suspect` to flag every row whose integer `key` is in `members`. False positives are possible.

    Keys are looked up in a bounded-size broadcast bitmap (a single-hash Bloom filter), so `rows` is not shuffled.
    """
    bit_index = F.pmod(F.xxhash64(F.col(key).cast("bigint")), 64 * _BITMAP_WORDS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap_cols = {"word": F.shiftright(bit_index, 6), "mask": mask}
    bitmap = (
        members.select(key)
        .withColumns(bitmap_cols)
        .groupBy("word")
        .agg(F.bit_or("mask").alias("bits"))
    )
    is_set = F.coalesce(F.col("bits").bitwiseAND(F.col("mask")), F.lit(0)) != 0
    joined = rows.withColumns(bitmap_cols).join(F.broadcast(bitmap), "word", "left")
    return joined.select(*rows.columns, is_set.alias("is_suspect"))


def hash_join_key(name: str) -> Column:
    """Hash a column with SHA-256 to produce a non-null join key of at most 32 bytes."""
    return F.unhex(F.coalesce(F.sha2(F.col(name).cast("string"), 256), F.lit("")))


def join_skewed(
    rows: DataFrame, table: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join skewed `rows` with a materialised lookup `table` that has one bounded-size row per `key`.

    The table's `count_col` holds the row count for each key. Hot keys, with more than 1 / `_BROADCAST_KEYS` of all
    rows, use a broadcast join to avoid shuffling their rows. There are always fewer than `_BROADCAST_KEYS` hot keys.
    """
    n_keys, n_rows = table.agg(F.count("*"), F.sum(count_col)).first()
    if n_keys <= _BROADCAST_KEYS:
        return rows.join(F.broadcast(table), key)
    hot_keys = F.broadcast(table.filter(F.col(count_col) > n_rows / _BROADCAST_KEYS))
    remaining_rows = rows.join(hot_keys, key, "left_anti")
    return rows.join(hot_keys, key).unionByName(remaining_rows.join(table, key))


def restore_with_results(
    rows: DataFrame, struct_col: str, results: Mapping[str, Column]
) -> DataFrame:
    """Unpack `struct_col`, which isolates the input columns from intermediate ones, and add the `results` columns."""
    passthrough_names = (
        name
        for name in rows.schema[struct_col].dataType.names
        if name.lower() not in results
    )
    passthrough_cols = (
        F.col(struct_col)[name].alias(name) for name in passthrough_names
    )
    return rows.select(
        *passthrough_cols, *(value.alias(name) for name, value in results.items())
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bounded_sample(labels: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, chosen by `doc_id` hash and small enough to broadcast."""
    # Downsample first so that the final sort sees only a small multiple of `limit` rows, regardless of task count.
    candidates = labels.filter(
        F.pmod(F.xxhash64("doc_id"), max(1, labels.count() // (2 * limit))) == 0
    )
    return candidates.orderBy(F.xxhash64("doc_id"), *labels.columns).limit(limit)


def with_running_total(
    rows: DataFrame, value_col: str, order: Sequence[Column | str], *groups: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each group. Group keys must not be null.

    The `range` column must partition each group into contiguous ranges following `order`. Ranges are
    summed in parallel, and only their totals are combined in a single partition.
    """

    def sum_preceding(
        partition_by: Sequence[Column | str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value_col).over(window) - F.col(value_col)

    range_keys = [*groups, "range"]
    range_totals = rows.groupBy(*range_keys).agg(F.sum(value_col).alias(value_col))
    range_offsets = range_totals.select(
        *range_keys, sum_preceding(groups, ["range"]).alias("before")
    )
    return rows.join(range_offsets, range_keys).withColumn(
        "before", F.col("before") + sum_preceding(range_keys, order)
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Stage]:
    """Wrap `session.staging` so that Spark deletes each step's shuffle files as soon as its table is written."""
    with settings(spark, {_SHUFFLE_CLEANUP: "true"}), staging(spark) as stage:
        yield stage


def with_file_compaction(
    stage: Stage, input_size: int, per_file: int = TEXT_BYTES_PER_FILE
) -> Stage:
    """Wrap `stage` to compact small derived tables into one file for every `per_file` units of `input_size`.

    Rows are repartitioned after they are computed, preserving upstream parallelism. Otherwise each task would write
    a small file, allocating writer buffers and, on a mounted file system, spawning several executor subprocesses.
    Repartitioning is skipped if the input is large enough to fill one file per shuffle partition.
    """
    n_files = input_size // per_file + 1

    def compact_and_stage(rows: DataFrame) -> DataFrame:
        n_shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return stage(
            rows.repartition(n_files) if n_files < n_shuffle_partitions else rows
        )

    return compact_and_stage

"""Exact Jaccard self-join of word shingle sets, using the size-aware algorithm of Deng, Tao and Li (2018).

1. Prefix filter: similar sets share two shingles in their *prefix*, the rarest shingles of each set (see
   `build_shingle_sets`). Sets that are indistinguishable to all other sets, such as exact duplicates, are
   collapsed into one equivalence *class*.
2. *Light* sets, up to a boundary size, enumerate the two-shingle subsets of their prefix and are matched only
   with sets that share a subset. *Heavy* sets would produce too many subsets, so they scan the inverted lists
   of their prefix instead. The boundary is chosen to minimise the estimated cost.
3. Positional filter: a set is pruned from a list if too few of its shingles follow the list's shingle to match
   even the smallest member.
4. A list's *leader* is its most representative member, such as the original among near-duplicates. Lists with
   the same leader are merged into one *group*, so a set is shuffled once per group rather than once per shingle.
   Groups are partitioned into *tiles* of bounded size, within which exact overlaps are computed.

Candidate pairs are never written out or shuffled.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    from_binaries,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from wattloom.llm.components import EDGE_SCHEMA, compute_star_edges, with_component_id
from wattloom.llm.corpus import (
    deduplicate_by_doc_id,
    with_file_compaction,
    count_text_bytes,
    working_tables,
)
from wattloom.llm.shingle_sets import build_shingle_sets
from wattloom.session import Stage, staged

# A tile holds at most two blocks. A set's weight is its shingle count, with a minimum of `_MIN_WEIGHT`.
BLOCK_WEIGHT = 2**19
_MIN_WEIGHT = 256
# Target number of sets per block, used wherever small blocks do not increase replication.
_SMALL_SET_COUNT = 64

# Shuffling one inverted-list row costs about as much as scanning this many entries in memory.
_ROW_COST = 128
_EXACT_SIZES = 1024


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the document's connected component.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least `threshold`. Words
    are compared after ASCII lowercasing. A text shorter than `shingle_words` forms a single shingle; a null
    text or one without words has no shingles and no edges. Rows with a null id are dropped, duplicate rows
    count once, other columns are ignored, and empty input returns an empty result. `boundary` (chosen by the
    cost model if None) and `block_weight` affect performance only.

    A large group is first connected within random blocks that each include the leader. Only the members outside
    its largest component are then compared with all others. Near-duplicates of one text therefore take linear
    time; only texts that fall just below the threshold against many others cost more.
    """
    with working_tables(docs.sparkSession) as stage:
        join = _JaccardJoin(
            docs, shingle_words, threshold, boundary, block_weight, stage
        )
        stage = with_file_compaction(stage, join.n_bytes)
        star_edges = compute_star_edges(
            join.links(join.random_blocks(), spanning=True), stage
        )
        large_groups = join.groups.filter("n_blocks > 1")
        if not large_groups.isEmpty():
            members = stage(
                with_component_id(large_groups, star_edges, "doc_id", "component")
            )
            largest = stage(
                members.groupBy("leader", "component")
                .count()
                .groupBy("leader")
                .agg(_argmax_by_count("component"))
            )
            tiles = join.all_tiles(
                members.join(largest, "leader"),
                settled=F.col("component") == F.col("largest"),
            )
            star_edges = compute_star_edges(
                star_edges.union(join.links(tiles, spanning=True)), stage
            )
        components = with_component_id(
            join.membership, star_edges, "class_id", "component_id"
        )
        return with_file_compaction(staged, join.n_bytes)(
            components.select("doc_id", "n_shingles", "component_id")
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    block_weight: int = BLOCK_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return every edge of `near_duplicate_groups`, as class pairs (`high`, `low`) and a class membership table.

    The membership table has `doc_id`, `n_shingles`, `class_id` and `n_links`. Each document has an edge to the
    other members of its class and to all members of the paired classes. The number of pairs is quadratic in the
    size of a near-duplicate group; use `near_duplicate_groups` if only the groups are needed.
    """
    with working_tables(docs.sparkSession) as stage:
        join = _JaccardJoin(
            docs, shingle_words, threshold, boundary, block_weight, stage
        )
        pairs = staged(
            join.links(
                join.all_tiles(join.groups, settled=F.lit(False)), spanning=False
            ).distinct()
        )
        class_sizes = stage(
            join.membership.groupBy(F.col("class_id").alias("other")).count()
        )
        neighbours = pairs.union(pairs.select("low", "high")).union(
            class_sizes.select("other", "other")
        )
        neighbour_sizes = neighbours.toDF("class_id", "other").join(
            class_sizes, "other"
        )
        degrees = stage(
            neighbour_sizes.groupBy("class_id").agg(
                (F.sum("count") - 1).alias("n_links")
            )
        )
        members = join.membership.join(degrees, "class_id")
        return pairs, staged(
            members.select("doc_id", "n_shingles", "class_id", "n_links")
        )


def choose_boundary(sets: DataFrame) -> int:
    """Return the size boundary between light and heavy sets that minimises the estimated join cost.

    A light set costs one row per subset. A heavy set costs one row per prefix shingle, plus a scan of their
    inverted lists. Those lists mostly overlap, and a list longer than a block is mostly duplicates that need
    no comparison. Large sizes are rounded up to powers of two to bound the histogram.
    """
    size = F.col("size")
    prefix_length = F.size("prefix").cast("double")
    size_bin = F.when(size <= _EXACT_SIZES, size).otherwise(
        F.pow(2, F.ceil(F.log2(size))).cast("bigint")
    )
    light_cost = _ROW_COST * prefix_length * (prefix_length - 1) / 2
    heavy_cost = _ROW_COST * prefix_length + F.least(
        "longest_list", F.lit(BLOCK_WEIGHT // _MIN_WEIGHT)
    )
    histogram = sorted(
        sets.groupBy(size_bin).agg(F.sum(light_cost - heavy_cost)).collect()
    )
    sizes, extra_costs = zip((0, 0), *histogram, strict=True)
    return sizes[np.argmin(np.cumsum(extra_costs))]


class _JaccardJoin:
    """Materialised equivalence classes and candidate groups for the Jaccard self-join of a corpus."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        boundary: int | None,
        block_weight: int,
        stage: Stage,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must lie in (0, 1]"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        docs = deduplicate_by_doc_id(docs)
        self.n_bytes = count_text_bytes(docs)
        self._block_weight, self._stage = block_weight, with_file_compaction(
            stage, self.n_bytes
        )
        sets = build_shingle_sets(docs, shingle_words, self._threshold, self.n_bytes)
        sets = stage(sets.withColumn("class_key", self._class_key()))
        class_aggs = [
            F.any_value(name).alias(name)
            for name in sets.drop("doc_id", "class_key").columns
        ]
        classes = sets.filter("class_key IS NOT NULL").groupBy("class_key")
        self._classes = self._stage(
            classes.agg(F.min("doc_id").alias("doc_id"), *class_aggs)
        )

        class_ids = self._classes.select("class_key", F.col("doc_id").alias("class_id"))
        members = sets.select("doc_id", F.col("size").alias("n_shingles"), "class_key")
        singletons = members.filter("class_key IS NULL").withColumn(
            "class_id", F.col("doc_id")
        )
        self.membership = (
            members.join(class_ids, "class_key")
            .unionByName(singletons)
            .drop("class_key")
        )
        self.groups = self._groups(
            choose_boundary(self._classes) if boundary is None else boundary
        )

    def random_blocks(self) -> DataFrame:
        """Build tiles of one random block plus the leader. Multi-block groups are hashed twice so tiles overlap."""
        replicas = self.groups.withColumn(
            "deal", F.explode(F.sequence(F.lit(1), F.least("n_blocks", F.lit(2))))
        )
        tile = F.array("deal", F.pmod(F.xxhash64("doc_id", "deal"), "n_blocks")).alias(
            "tile"
        )
        members = replicas.select(
            "leader", tile, F.explode(F.array("doc_id", "leader")).alias("doc_id")
        )
        return members.distinct().withColumn("probes", F.lit(True))

    def all_tiles(self, members: DataFrame, settled: Column) -> DataFrame:
        """Build tiles that cover every pair of members in a group, except pairs where both are `settled`."""
        members = members.select("leader", "doc_id", "weight", settled.alias("settled"))
        weights = {
            "n_open": F.expr("sum(IF(settled, 0, weight))"),
            "n_settled": F.expr("sum(IF(settled, weight, 0))"),
        }
        weight_per_block = F.least(
            F.greatest(weights["n_open"], F.lit(_SMALL_SET_COUNT * _MIN_WEIGHT)),
            F.lit(self._block_weight),
        )
        counts = members.groupBy("leader").agg(
            *(F.ceil(weights[key] / weight_per_block).alias(key) for key in weights)
        )
        n_open, n_settled, block, other_block = map(
            F.col, ("n_open", "n_settled", "block", "other")
        )
        doc_hash = F.xxhash64("doc_id")
        # Unsettled blocks are numbered first, and the lower-numbered block of each tile is the probe side.
        max_other_block = (
            F.when(F.col("settled"), n_open).otherwise(n_open + n_settled) - 1
        )
        tile = F.array(F.least(block, other_block), F.greatest(block, other_block))
        return (
            members.join(self._stage(counts.filter(n_open > 0)), "leader")
            .withColumn(
                "block", F.when(F.col("settled"), n_open + F.pmod(doc_hash, n_settled))
            )
            .withColumn("block", F.coalesce(block, F.pmod(doc_hash, n_open)))
            .withColumn("other", F.explode(F.sequence(F.lit(0), max_other_block)))
            .select(
                "leader",
                tile.alias("tile"),
                "doc_id",
                (block <= other_block).alias("probes"),
            )
        )

    def links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return the edges within each tile as `EDGE_SCHEMA` rows, or with `spanning` an equally connected forest."""
        threshold = self._threshold
        select_edges = _spanning_edges if spanning else _all_edges

        def compute_tile_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            doc_ids = tile["doc_id"].to_numpy()
            high, low = select_edges(len(tile), _scan_inverted_lists(tile, threshold))
            return pa.table({"high": doc_ids[high], "low": doc_ids[low]})

        sets = tiles.join(self._classes.select("doc_id", "size", "shared"), "doc_id")
        return sets.groupBy("leader", "tile").applyInArrow(
            compute_tile_edges, EDGE_SCHEMA
        )

    def _class_key(self) -> Column:
        """Return a key that is equal for similar sets differing only in unshared shingles; null if none is shared."""
        n_shared, size = F.col("n_shared"), F.col("size")
        is_similar = (
            n_shared * self._threshold.denominator
            >= (2 * size - n_shared) * self._threshold.numerator
        )
        key = F.concat_ws(
            " ", F.sha2("shared", 256), size, F.when(~is_similar, F.col("doc_id"))
        )
        return F.when(n_shared > 0, key)

    def _groups(self, boundary: int) -> DataFrame:
        """Return one row per group (`leader`) and member, with the member's `weight` and the group's `n_blocks`."""
        entries = self._list_entries(boundary)
        list_stats = entries.groupBy("list").agg(
            F.expr(
                "max_by(doc_id, INT(typicality) * 100000000000000000000BD - doc_id)"
            ).alias("leader"),
            F.min("size").alias("smallest"),
            F.max("largest_partner").alias("largest_wanted"),
            (F.bool_or("asks") & (F.count("*") > 1)).alias("is_scanned"),
        )
        leaders = self._stage(
            list_stats.filter("is_scanned AND smallest <= largest_wanted").drop(
                "is_scanned"
            )
        )
        candidates = entries.join(leaders, "list").filter(
            "smallest <= largest_partner AND size <= largest_wanted"
        )
        weight = F.greatest("size", F.lit(_MIN_WEIGHT)).alias("weight")
        members = self._stage(candidates.select("leader", "doc_id", weight).distinct())
        n_blocks = F.ceil(
            F.greatest(
                F.count("*") / _SMALL_SET_COUNT, F.sum("weight") / self._block_weight
            )
        )
        block_counts = (
            members.groupBy("leader")
            .agg(F.when(F.count("*") > 1, n_blocks).alias("n_blocks"))
            .dropna()
        )
        return members.join(self._stage(block_counts), "leader")

    def _list_entries(self, boundary: int) -> DataFrame:
        """Build the inverted-list entries for each subset or shingle. `asks` marks the sets that probe the list.

        `largest_partner` is the maximum size of a similar set whose rarest shared shingles are the list's key.
        """
        size = F.col("size")
        min_overlap = F.col("needed")
        prefix = F.col("prefix")
        threshold = self._threshold

        def build_subset_keys(second: Column, index: Column) -> Column:
            return F.transform(
                F.slice(prefix, 1, index),
                lambda first: build_key(F.xxhash64(first, second), index - 1),
            )

        def build_key(key: Column, n_skipped: Column) -> Column:
            return F.struct(
                key.alias("key"), (F.col("n_shared") - n_skipped).alias("overlap")
            )

        def size_band(count: Column) -> Column:
            return F.floor(F.log(count) / max(-2 * math.log(threshold), 0.01))

        def build_entries(sets: DataFrame, keys: Column, is_probe: Column) -> DataFrame:
            # Sets of very different sizes cannot be similar, so pairs are matched only in the smaller set's size band.
            banded = sets.withColumn(
                "band", F.explode(F.sequence(size_band(min_overlap), size_band(size)))
            )
            max_size_sum = F.expr(
                f"overlap * {threshold.numerator + threshold.denominator} DIV {threshold.numerator}"
            )
            return banded.select("*", F.inline(keys)).select(
                F.xxhash64("key", "band").alias("list"),
                "doc_id",
                "size",
                "typicality",
                (max_size_sum - size).alias("largest_partner"),
                is_probe.alias("asks"),
            )

        # Sets that can match on a single shared shingle also need the per-shingle inverted lists.
        # Light sets must be indexed there too if they are large enough to match a heavy set.
        needs_scan = (size > boundary) | (min_overlap == 1)
        indexed_sets = self._classes.filter(
            needs_scan | (size >= math.ceil(threshold * (boundary + 1)))
        )
        light_sets = self._classes.filter(size <= boundary)
        subsets = F.flatten(F.transform(prefix, build_subset_keys))
        shingles = F.transform(prefix, build_key)
        return build_entries(light_sets, subsets, F.lit(True)).union(
            build_entries(indexed_sets, shingles, needs_scan)
        )


def _argmax_by_count(col_name: str) -> Column:
    return F.max(F.struct("count", col_name))[col_name].alias("largest")


def _scan_inverted_lists(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set in a tile with its similar sets, counting overlaps over its shingles' inverted lists.

    A shingle present in most sets is indexed by its complement, the sets that lack it. This preserves the
    symmetric difference between any two sets and keeps the lists short for near-duplicates.
    """
    data, offsets = from_binaries(tile["shared"].combine_chunks())
    sizes = tile["size"].to_numpy()
    set_ids = offsets_to_parent_indices(offsets // 8)
    _, list_ids, lengths = np.unique(
        data.view(np.uint64), return_inverse=True, return_counts=True
    )
    frequent = np.flatnonzero(2 * lengths > len(tile))
    is_frequent = 2 * lengths[list_ids] > len(tile)
    complement = np.ones((len(tile), len(frequent)), bool)
    complement[
        set_ids[is_frequent], np.searchsorted(frequent, list_ids[is_frequent])
    ] = False
    rows, cols = np.nonzero(complement)
    set_ids = np.append(set_ids[~is_frequent], rows)
    list_ids = np.append(list_ids[~is_frequent], frequent[cols])

    lengths = np.bincount(list_ids)
    n_lists = np.bincount(set_ids, minlength=len(tile))
    entries = set_ids[np.argsort(list_ids)]
    list_offsets = lengths_to_offsets(lengths)
    list_ids = list_ids[np.argsort(set_ids)]
    set_offsets = lengths_to_offsets(n_lists)
    majority_distances = n_lists + sizes - np.diff(offsets) // 8
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        probed_ids = list_ids[set_offsets[probe] : set_offsets[probe + 1]]
        overlap = np.bincount(
            entries[concat_ranges(list_offsets[probed_ids], lengths[probed_ids])],
            minlength=len(tile),
        )
        distances = majority_distances + majority_distances[probe] - 2 * overlap
        union_sizes = (sizes + sizes[probe] + distances) // 2
        is_similar = (
            union_sizes - distances
        ) * threshold.denominator >= union_sizes * threshold.numerator
        is_similar[probe] = False
        yield probe, np.flatnonzero(is_similar)


def _all_edges(
    n_sets: int, found: Iterator[tuple[int, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    adjacency = np.zeros((n_sets, n_sets), bool)
    for probe, matches in found:
        adjacency[np.maximum(probe, matches), np.minimum(probe, matches)] = True
    return np.nonzero(adjacency)


def _spanning_edges(
    n_sets: int, found: Iterator[tuple[int, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    roots = np.arange(n_sets)
    for probe, matches in found:
        merge_mask = np.zeros(n_sets, bool)
        merge_mask[roots[probe]] = merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    non_roots = np.flatnonzero(roots != np.arange(n_sets))
    return non_roots, roots[non_roots]

"""Exact item co-occurrence counts for baskets of any size.

Pair generation is quadratic in basket size, so only small baskets are expanded directly into item
pairs. Large baskets, however many there are, are bucketed into size tiers. Items that appear in
exactly the same large baskets in a tier and all higher tiers form a group, and that tier generates
group pairs instead. Group pairs are expanded only into item pairs that could appear in the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail import scratch
from shoptrail.operators.counting import count_by, order_by_count_desc
from shoptrail.operators.joins import lookup_join, with_group_totals
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.reshaping import union_all
from shoptrail.operators.skew import apply_with_skew_split
from shoptrail.operators.tasks import use_small_partitions, estimate_task_count

TILE_ITEMS = 256
LARGE_BASKET_THRESHOLD = 128
# Basket sizes within a tier differ by at most this factor.
TIER_RATIO = 4
# Number of pairs that cost about as much to process as one event row.
PAIRS_PER_ROW = 4

PAIR = ["item_a", "item_b"]

# Maps each tier to its co-occurring group pairs and their shared basket counts in that tier.
Overlaps = dict[int, DataFrame]


def _with_size_via_window(rows: DataFrame) -> DataFrame:
    size = F.count("*").over(Window.partitionBy("basket"))
    return rows.repartition("basket").distinct().withColumn("size", size)


def _with_size_via_join(rows: DataFrame) -> DataFrame:
    return with_group_totals(rows.distinct(), ["basket"], F.count("*").alias("size"))


def _canonicalize_pair(left: str, right: str) -> list[Column]:
    return [least(left, right).alias("item_a"), greatest(left, right).alias("item_b")]


def _explode_symmetric_pairs(left: str, right: str) -> Column:
    orderings = [
        struct(col(a).alias(left), col(b).alias(right)) for a, b in (PAIR, PAIR[::-1])
    ]
    return inline(array_distinct(array(*orderings)))


def _jaccard_similarity() -> Column:
    shared = col("shared")
    return (shared / (col("baskets_a") + col("baskets_b") - shared)).alias("similarity")


def _is_large_basket() -> Column:
    return col("size") > LARGE_BASKET_THRESHOLD


def _size_tier() -> Column:
    return ceil(log(float(TIER_RATIO), col("size") / LARGE_BASKET_THRESHOLD))


def _estimate_pair_cost() -> Column:
    """Build an aggregate estimating pair generation cost from ``size``, in equivalent rows."""
    return zeroifnull(ceil(F.sum((col("size") - 1) / 2) / PAIRS_PER_ROW))


def _generate_item_pairs(members: DataFrame) -> DataFrame:
    """Return ``basket``, ``item_a`` and ``item_b`` for every item pair within a basket.

    ``members`` must include the basket ``size``. A large basket is hashed into blocks, and each
    pair of blocks forms a separately grouped tile, so a task handles at most about
    ``2 * TILE_ITEMS`` items of a basket at once. Tiles are much smaller than the pairs they
    explode into, so the partition count is based on the number of pairs.
    """
    (pair_cost,) = members.agg(_estimate_pair_cost()).first()
    num_blocks = ceil(col("size") / TILE_ITEMS)
    block = col("block")
    other_block = col("other")
    tiles = (
        members.filter(col("size") > 1)
        .withColumn("block", pmod(xxhash64("item"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .groupBy(
            "basket",
            least(block, other_block).alias("i"),
            greatest(block, other_block).alias("j"),
        )
        .agg(
            collect_list(when(block <= other_block, col("item"))).alias("firsts"),
            collect_list(when(block >= other_block, col("item"))).alias("seconds"),
            bool_or(block != other_block).alias("two_blocks"),
        )
    )
    return (
        tiles.withColumn("tile", xxhash64("basket", "i", "j"))
        .repartition(estimate_task_count(members.sparkSession, pair_cost), "tile")
        .withColumn("first", explode("firsts"))
        .withColumn("second", explode("seconds"))
        .filter(col("two_blocks") | (col("first") < col("second")))
        .select("basket", *_canonicalize_pair("first", "second"))
    )


class Baskets:
    """Item sets built from rows of non-null ``basket`` and ``item``. Duplicates are ignored."""

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        rows = rows.select("basket", "item")
        with use_small_partitions(self._spark, rows.count()):
            with_sizes = apply_with_skew_split(
                rows,
                ["basket"],
                ordinary=_with_size_via_window,
                hot=_with_size_via_join,
            )
            self.members = scratch.materialize(with_sizes, "basket-members")
            by_tier = self.members.groupBy(when(_is_large_basket(), _size_tier()))
            cost_by_tier = dict(by_tier.agg(_estimate_pair_cost()).collect())
            self._small_load = cost_by_tier.pop(None, 0)
            self._tiers = sorted(cost_by_tier)
            self.items = scratch.materialize(self._grouped_items(), "basket-items")

    def count(self) -> DataFrame:
        """Return a single-row DataFrame with the number of baskets."""
        sizes = self.members.groupBy("size").agg(
            expr("count(*) DIV size").alias("baskets")
        )
        return sizes.agg(zeroifnull(F.sum("baskets")).alias("baskets"))

    def repeated_pairs(self, min_support: int = 2) -> DataFrame:
        """Return pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

        ``shared`` is the pair's basket count; ``baskets_a`` and ``baskets_b`` are per-item counts.
        """
        overlaps = self._overlaps(min_support)
        large_basket_pairs = [
            self._all_item_pairs(overlaps, tier, min_support) for tier in overlaps
        ]
        return self._counted(large_basket_pairs, overlaps, min_support)

    def occurrences(self, pairs: DataFrame, min_support: int) -> DataFrame:
        """Return ``basket`` and the ``rarer`` and ``other`` item for each occurrence of a pair.

        ``pairs`` is the output of :meth:`repeated_pairs`. Large baskets are joined against it
        rather than expanded into all of their pairs.
        """
        a_is_rarer = col("baskets_a") <= col("baskets_b")
        ordered_pair = when(a_is_rarer, array(*PAIR)).otherwise(array(*PAIR[::-1]))
        pairs = pairs.select(
            *PAIR, ordered_pair[0].alias("rarer"), ordered_pair[1].alias("other")
        )
        large_baskets = self.members.filter(_is_large_basket()).select("basket", "item")
        rarer_matches = lookup_join(
            large_baskets.toDF("basket", "rarer"), pairs, ["rarer"]
        )
        large_basket_matches = rarer_matches.join(
            large_baskets.toDF("basket", "other"), ["basket", "other"]
        )
        small_basket_matches = lookup_join(
            self._small_meetings(min_support), pairs, PAIR
        )
        return small_basket_matches.unionByName(large_basket_matches).drop(*PAIR)

    def nearest(self, k: int, min_support: int = 2) -> DataFrame:
        """Return the top ``k`` neighbors (``other``) of each ``item`` by Jaccard ``similarity``."""
        overlaps = self._overlaps(min_support)
        large_basket_pairs = [
            self._best_item_pairs(overlaps, tier, min_support, k) for tier in overlaps
        ]
        pair_counts = self._counted(large_basket_pairs, overlaps, min_support)
        candidates = pair_counts.select(
            _explode_symmetric_pairs("item", "other"), "shared", _jaccard_similarity()
        )
        neighbors = top_k_per_group(
            candidates, ["item"], order_by_count_desc("similarity", "other"), k
        )
        group_pair_count = sum(overlap.count() for overlap in overlaps.values())
        with use_small_partitions(
            self._spark, self._small_load + group_pair_count // PAIRS_PER_ROW
        ):
            return scratch.materialize(neighbors, "nearest-items")

    def _grouped_items(self) -> DataFrame:
        """Return each item's ``baskets`` count and per-tier group ID (the group's smallest item).

        An item's set of large baskets is unbounded, so it is represented by a 128-bit hash.
        """

        def hash_large_baskets(tier: int) -> Column:
            hashes = (
                when(_size_tier() >= tier, xxhash64(lit(seed), "basket"))
                for seed in (1, 2)
            )
            return array(*map(bit_xor, hashes)).alias(f"group{tier}")

        signatures = map(hash_large_baskets, self._tiers)
        items = self.members.groupBy("item").agg(
            F.count("*").alias("baskets"), *signatures
        )
        result = items
        for group_col in items.columns[2:]:
            group_ids = (
                items.filter(col(group_col)[0].isNotNull())
                .groupBy(group_col)
                .agg(F.min("item"))
            )
            result = lookup_join(
                result, group_ids.toDF(group_col, "name"), [group_col], "left"
            )
            result = result.withColumn(group_col, coalesce("name", "item")).drop("name")
        return result

    def _common(self, min_support: int, tier: int) -> DataFrame:
        """Return ``item``, ``baskets`` and ``group`` for items that meet ``min_support``."""
        frequent_items = self.items.filter(col("baskets") >= min_support)
        return frequent_items.select(
            "item", "baskets", col(f"group{tier}").alias("group")
        )

    def _small_meetings(self, min_support: int) -> DataFrame:
        frequent_items = self.items.filter(col("baskets") >= min_support)
        members = self.members.filter(~_is_large_basket()).join(
            frequent_items, "item", "left_semi"
        )
        return _generate_item_pairs(members)

    def _overlaps(self, min_support: int) -> Overlaps:
        overlaps = {}
        for tier in self._tiers:
            members = self.members.filter(_is_large_basket() & (_size_tier() == tier))
            groups = members.join(self._common(min_support, tier), "item").select(
                "basket", "group"
            )
            groups = _with_size_via_join(groups.toDF("basket", "item"))
            with scratch.materialized(groups, "basket-groups") as groups:
                (pair_cost,) = groups.agg(_estimate_pair_cost()).first()
                group_pairs = _generate_item_pairs(groups).union(
                    groups.select("basket", "item", "item")
                )
                counts = count_by(group_pairs, *PAIR, name="shared")
                with use_small_partitions(self._spark, pair_cost):
                    overlaps[tier] = scratch.materialize(counts, "group-overlaps")
        return overlaps

    def _with_giants(
        self, pairs: DataFrame, overlaps: Overlaps, min_support: int
    ) -> DataFrame:
        """Add the large-basket counts in ``overlaps`` to ``shared``, then apply ``min_support``."""
        for side in "ab":
            item_stats = self.items.toDF(
                *(f"{name}_{side}" for name in self.items.columns)
            )
            pairs = pairs.join(item_stats, f"item_{side}")
        for tier, overlap in overlaps.items():
            group_cols = (f"group{tier}_a", f"group{tier}_b")
            pairs = pairs.withColumns(
                {"low": least(*group_cols), "high": greatest(*group_cols)}
            )
            pairs = lookup_join(
                pairs, overlap.toDF("low", "high", "more"), ["low", "high"], "left"
            )
            pairs = pairs.withColumn("shared", col("shared") + zeroifnull("more")).drop(
                "more"
            )
        frequent_pairs = pairs.filter(col("shared") >= min_support)
        return frequent_pairs.select(*PAIR, "shared", "baskets_a", "baskets_b")

    def _counted(
        self, large_basket_pairs: list[DataFrame], overlaps: Overlaps, min_support: int
    ):
        """Count total support for small-basket pairs and the given pairs; drop infrequent ones."""
        candidates = [
            pairs.select(*PAIR, lit(0).alias("shared")) for pairs in large_basket_pairs
        ]
        small_basket_pairs = self._small_meetings(min_support).select(
            *PAIR, lit(1).alias("shared")
        )
        pairs = (
            union_all([small_basket_pairs, *candidates])
            .groupBy(*PAIR)
            .agg(F.sum("shared").alias("shared"))
        )
        return self._with_giants(pairs, overlaps, min_support)

    def _close_groups(
        self, overlaps: Overlaps, tier: int, min_support: int
    ) -> DataFrame:
        """Return frequent (``group``, ``partner``) pairs that co-occur in ``tier``.

        Support is counted over this tier and all higher tiers.
        """
        higher_overlaps = {
            other_tier: overlap
            for other_tier, overlap in overlaps.items()
            if other_tier > tier
        }
        group_pairs = self._with_giants(overlaps[tier], higher_overlaps, min_support)
        return group_pairs.select(
            _explode_symmetric_pairs("group", "partner"), "shared"
        )

    def _all_item_pairs(
        self, overlaps: Overlaps, tier: int, min_support: int
    ) -> DataFrame:
        """Expand frequent group pairs into item pairs, all of which meet ``min_support``."""
        items = self._common(min_support, tier).select("item", "group")
        group_pairs = self._close_groups(overlaps, tier, min_support)
        left_expanded = lookup_join(
            items.toDF("item_a", "group"), group_pairs, ["group"]
        ).repartition("item_a")
        pairs = lookup_join(left_expanded, items.toDF("item_b", "partner"), ["partner"])
        return pairs.filter(col("item_a") < col("item_b"))

    def _best_item_pairs(self, overlaps: Overlaps, tier: int, min_support: int, k: int):
        """Return nearest-neighbor candidate pairs using only large baskets in ``tier`` and above.

        Additional shared baskets can only increase similarity, so a pruned neighbor that shares no
        other baskets cannot reach the top ``k``. Within a group, the least frequent items are the
        best neighbors, and items with the same group and basket count have the same top neighbors.
        """
        items = self._common(min_support, tier)
        limit = k + 1
        rarest = top_k_per_group(items, ["group"], [asc("baskets"), asc("item")], limit)
        rarest = rarest.drop("row_no").toDF("other", "baskets_b", "partner")
        items = items.withColumnRenamed("baskets", "baskets_a")
        keys = ["group", "baskets_a"]
        candidates = lookup_join(
            self._close_groups(overlaps, tier, min_support), rarest, ["partner"]
        )
        candidates = lookup_join(candidates, items.select(*keys).distinct(), ["group"])
        candidates = candidates.select(*keys, "other", _jaccard_similarity())
        neighbors = top_k_per_group(
            candidates, keys, order_by_count_desc("similarity", "other"), limit
        )
        pairs = lookup_join(items, neighbors, keys).filter(col("item") != col("other"))
        return pairs.select(*_canonicalize_pair("item", "other"))

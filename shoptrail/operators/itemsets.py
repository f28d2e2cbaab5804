"""Mine frequent itemsets of any size, even when some baskets contain most of the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
)

from shoptrail import scratch
from shoptrail.operators.cooccurrence import PAIR, Baskets
from shoptrail.operators.counting import count_by
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.reshaping import union_all


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each basket's itemsets, given as a prefix (``stem``) and last ``item``, by one item.

    A candidate can be frequent only if dropping either of its last two items leaves a frequent set.
    """
    suffixes = sort_array(collect_list("item")).alias("endings")
    remaining_suffixes = F.slice("endings", col("place") + 2, size("endings"))
    return (
        occurrences.groupBy("basket", "stem")
        .agg(suffixes)
        .select("*", posexplode("endings").alias("place", "next"))
        .withColumn("item", explode(remaining_suffixes))
        .select("basket", array_append("stem", col("next")).alias("stem"), "item")
    )


def frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return each sorted itemset (``items``) whose ``baskets`` count is at least ``min_support``.

    Frequent pairs are computed first. Larger itemsets grow by one item per iteration, starting
    from their rarest item, which appears in few frequent pairs. Each iteration is a grouped count,
    so the full list of frequent items or itemsets is never collected.
    """
    frequent_items = baskets.items.filter(col("baskets") >= min_support)
    pairs = scratch.materialize(baskets.repeated_pairs(min_support), "frequent-pairs")
    results = [
        frequent_items.select(array("item").alias("items"), "baskets"),
        pairs.select(array(*PAIR).alias("items"), col("shared").alias("baskets")),
    ]
    occurrences = baskets.occurrences(pairs, min_support).select(
        "basket", array("rarer").alias("stem"), col("other").alias("item")
    )
    state = scratch.IterationState("itemsets")
    while True:
        candidates = state.store(_extend_itemsets(occurrences))
        counts = count_by(candidates, "stem", "item", name="baskets")
        frequent = scratch.materialize(
            counts.filter(col("baskets") >= min_support), "itemsets"
        )
        if frequent.isEmpty():
            return union_all(results)
        items = sort_array(array_append("stem", col("item")))
        results.append(frequent.select(items.alias("items"), "baskets"))
        occurrences = lookup_join(candidates, frequent, ["stem", "item"], "left_semi")

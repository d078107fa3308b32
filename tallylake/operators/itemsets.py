"""Frequent itemset mining up to a maximum itemset size.

MLlib's FP-growth has no size limit, so it never finishes once many baskets share a few dozen
items. This module extends only frequent itemsets, one item at a time, as in Apriori.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from tallylake.operators.conform import union_by_name
from tallylake.operators.joins import lookup_join
from tallylake.operators.tasks import repartition_across_cores
from tallylake.scratch import checkpoint, materialize


def frequent_itemsets(
    basket_items: DataFrame, min_support_count: int, max_size: int
) -> DataFrame:
    """Return sorted frequent itemsets and their support counts from distinct (basket, item) rows.

    Each level tracks a basket's frequent prefixes, along with only those subsequent items that
    keep the prefix frequent. Identical baskets collapse into one weighted row, and counts are
    pre-aggregated before the shuffle. Infrequent items are pruned before baskets are aggregated.
    """
    basket_items = basket_items.toDF("basket", "item")

    def filter_by_support(df: DataFrame) -> DataFrame:
        support_counts = df.groupBy("items").agg(F.sum("baskets").alias("baskets"))
        return materialize(support_counts.filter(col("baskets") >= min_support_count))

    levels = [
        filter_by_support(
            basket_items.select(array("item").alias("items"), lit(1).alias("baskets"))
        )
    ]
    baskets = (
        lookup_join(
            basket_items,
            levels[0].select(col("items")[0].alias("item")),
            ["item"],
            "semi",
        )
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("later"))
        .groupBy("later")
        .agg(count("*").alias("baskets"))
    )
    itemsets = checkpoint(baskets.withColumn("basket", monotonically_increasing_id()))
    itemsets = itemsets.withColumn("items", F.slice("later", 1, 0))
    for size in range(2, max_size + 1):
        # These rows are small but expensive to process, so repartition before each explode.
        extended = repartition_across_cores(
            _extend_itemsets(repartition_across_cores(itemsets, "basket", "items")),
            "basket",
            "items",
        )
        extended = extended.select(
            "basket", "baskets", "items", explode("later").alias("item")
        )
        candidates = extended.withColumn("items", array_append("items", col("item")))
        levels.append(filter_by_support(candidates))
        if size < max_size:
            itemsets = materialize(
                lookup_join(candidates, levels[-1].select("items"), ["items"], "semi")
                .groupBy(
                    "basket", "baskets", F.slice("items", 1, size - 1).alias("items")
                )
                .agg(sort_array(collect_list("item")).alias("later"))
                .filter(F.size("later") > 1)
            )
    return union_by_name(*levels)


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    exploded = itemsets.select("*", posexplode("later").alias("place", "item"))
    return exploded.filter(col("place") + 1 < F.size("later")).select(
        "basket",
        "baskets",
        array_append("items", col("item")).alias("items"),
        F.slice("later", col("place") + 2, F.size("later")).alias("later"),
    )

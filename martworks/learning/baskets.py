"""Frequent itemset mining for products bought in the same order.

Each basket is passed to MLlib's PrefixSpan as a single-itemset sequence. Unlike FP-growth, it
supports a maximum pattern length, so a few similar bulk orders cannot cause a combinatorial
explosion. Its cost grows with the number of products, so those that cannot be in any frequent
itemset are pruned first. All counts are exact.
"""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    transform,
)

from martworks.operators.joins import broadcast_if_small, lookup_join
from martworks.session import cached
from martworks.sources import Sources, read_source
from martworks.storage import materialize

PARTNER_BUCKETS = 64

# Mining a prefix stays distributed while its projected database has more items than this.
ITEMS_PER_TASK = 250_000


def _build_baskets(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Collect the given products into a set per order, keeping sets of at least two."""
    return (
        lookup_join(
            order_lines, broadcast_if_small(products), "product_id", "left_semi"
        )
        .groupBy("order_id")
        .agg(collect_set("product_id").alias("products"))
        .filter(size("products") > 1)
    )


def _find_candidate_products(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return products that share at least `min_count` baskets with others from one hash bucket.

    A product always hashes to the same bucket, so both members of a frequent pair are retained.
    """
    others = array_remove("products", col("product_id"))
    buckets = transform(others, lambda other: pmod(F.hash(other), lit(PARTNER_BUCKETS)))
    return (
        baskets.select("products", explode("products").alias("product_id"))
        .select("product_id", explode(array_distinct(buckets)).alias("bucket"))
        .groupBy("product_id", "bucket")
        .count()
        .filter(col("count") >= min_count)
        .select("product_id")
        .distinct()
    )


def find_frequent_itemsets(
    items: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    support_divisor: int = 1000,
) -> DataFrame:
    """Find itemsets of 2 to `max_size` products that meet the minimum support.

    An itemset must occur in at least `min_baskets` orders and `1 / support_divisor` of all orders.
    Baskets contain only individually frequent products, which bounds their size for large orders.
    """
    order_lines = materialize(
        items.select("order_id", "product_id").dropna().distinct()
    )
    order_count = max(order_lines.select("order_id").distinct().count(), 1)
    min_count = max(min_baskets, -(-order_count // support_divisor))
    frequent_products = (
        order_lines.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    baskets = materialize(_build_baskets(order_lines, frequent_products))
    candidates = _find_candidate_products(baskets, min_count)
    basket_items = baskets.select("order_id", explode("products").alias("product_id"))
    baskets = _build_baskets(basket_items, candidates)
    with cached(baskets.select(array("products").alias("sequence"))) as sequences:
        prefix_span = PrefixSpan(
            minSupport=min((min_count - 0.5) / max(sequences.count(), 1), 1.0),
            maxPatternLength=max_size,
            maxLocalProjDBSize=ITEMS_PER_TASK,
        )
        patterns = materialize(prefix_span.findFrequentSequentialPatterns(sequences))
    products = sort_array(col("sequence")[0])
    return patterns.select(
        array_join(products, ",").alias("product_ids"),
        size(products).alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / order_count).alias("support"),
    ).filter((col("set_size") > 1) & (col("baskets") >= min_count))


def frequent_product_sets(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find sets of two to four products bought together in at least 0.1% of orders."""
    return find_frequent_itemsets(read_source(spark, sources, "raw_order_items"))

"""Market basket analysis: exact product co-occurrence counts for any basket size, and recommendations based on them.

A self-join on baskets would be quadratic in the size of the largest one. Four optimisations bound the work without
affecting the counts:

* Products on fewer than ``min_baskets`` lines cannot be in a frequent pair and are pruned.
* Among the large baskets, each product skips its own ``min_baskets - 1`` largest. The smallest basket shared by a
  frequent pair is never skipped, so the pair is still found, and only then looked up in the skipped baskets.
* The remaining items of large baskets are split into tiles of bounded size, which are distributed across the cluster.
* Raw pairs are not shuffled. Each product receives its more frequent basket neighbours as arrays of small integer codes
  and counts them locally. Best sellers are salted into several buckets (``lanes``), and only counts that can still
  reach the threshold are passed downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import sum_or_zero
from tillroll.operators.cleaning import filter_purchases
from tillroll.operators.joins import join_lookup, split_by_bloom_filter
from tillroll.operators.ranking import add_row_numbers, get_top_n_per_group
from tillroll.partitioning import Layout, repartition_for_row_count
from tillroll.schema import UNKNOWN_CODE, require_columns
from tillroll.settings import validate_count
from tillroll.workspace import checkpoint, stage

MIN_BASKETS = 5
PARTNERS = 10
OFFERS = 3
SLICE_PRODUCTS = 512
LANE_BASKETS = 100_000
BROADCAST_PRODUCTS = 200_000


def find_frequent_pairs(
    lines: DataFrame,
    min_baskets: int = MIN_BASKETS,
    slice_products: int = SLICE_PRODUCTS,
    baskets_per_salt: int = LANE_BASKETS,
    stored: bool = False,
) -> DataFrame:
    """Return every pair of product descriptions purchased together on at least ``min_baskets`` invoices, with its lift.

    ``slice_products`` (the line count above which a basket is large) and ``baskets_per_salt`` only affect partitioning.
    Purchases are scanned several times, so they are materialised first unless ``stored`` says the lines already are.
    """
    validate_count("min_baskets", min_baskets, 1)
    require_columns(lines, "invoice_no", "description")
    purchases = (
        filter_purchases(lines)
        .filter(F.col("invoice_no") != UNKNOWN_CODE)
        .select("invoice_no", "description")
    )
    items = purchases if stored else stage(purchases)
    basket_stats = _count_baskets(items, slice_products)
    basket_size = F.col("size")
    total_baskets, total_items, estimated_pairs = basket_stats.agg(
        *map(sum_or_zero, ("baskets", "size", "meetings"))
    ).first()
    items = join_lookup(
        items, basket_stats.select("invoice_no", "size").dropna(), "invoice_no", "left"
    )
    line_counts = _count_lines(items)
    products, product_count = _encode_frequent_products(line_counts, min_baskets)

    encoded_items = _join_products(items, products, product_count)
    retained_items = encoded_items.filter(
        ~F.array_contains("sits_out", F.col("invoice_no"))
    ).select(
        "invoice_no",
        "code",
        F.ceil(F.col("lines") / baskets_per_salt).alias("lanes"),
        F.coalesce(F.ceil(basket_size / slice_products), F.lit(1)).alias("slices"),
    )
    neighbour_lists = repartition_for_row_count(
        _build_neighbour_lists(retained_items, total_items),
        estimated_pairs // 2,
        "code",
        "lane",
    )
    candidates, product_support = _generate_candidate_pairs(
        neighbour_lists, products, min_baskets
    )
    pair_counts = _add_skipped_basket_counts(
        candidates, products, line_counts.filter(basket_size.isNotNull()), min_baskets
    )
    return _describe_pairs(
        pair_counts.filter(F.col("shared_baskets") >= min_baskets),
        product_support,
        total_baskets,
    )


def recommend_products(
    lines: DataFrame,
    pairs: DataFrame,
    customers: DataFrame,
    max_partners: int = PARTNERS,
    offers: int = OFFERS,
) -> DataFrame:
    """Recommend to each given customer the unpurchased products most often bought with their past purchases.

    Each purchased product adds its shared basket count to the score of its top ``max_partners`` co-purchased products.
    Candidates are shuffled as arrays of product ids, assigned in description order, and their scores are summed in the
    customer's task. ``lines`` and ``customers`` are each scanned once.
    """
    both_directions = F.array(
        *(
            F.struct(
                F.col(source_col).alias("description"),
                F.col(target_col).alias("partner"),
            )
            for source_col, target_col in (
                ("product_a", "product_b"),
                ("product_b", "product_a"),
            )
        )
    )
    directed_pairs = pairs.select(F.inline(both_directions), "shared_baskets")
    top_partners = stage(
        get_top_n_per_group(
            directed_pairs,
            "description",
            [F.desc("shared_baskets"), "partner"],
            max_partners,
        )
    )
    # Pairs are symmetric, so ``description`` also covers every product that appears as a partner.
    product_ids, _ = add_row_numbers(
        top_partners.select("description").distinct(), ["description"]
    )
    product_ids = stage(product_ids.withColumnRenamed("place", "product"))
    partner_scores = (
        top_partners.join(product_ids.toDF("partner", "choice"), "partner")
        .groupBy("description")
        .agg(F.collect_list(F.struct("choice", "shared_baskets")).alias("votes"))
        .join(product_ids, "description")
        .select("description", "product", "votes.choice", "votes.shared_baskets")
    )

    def sum_scores(df: DataFrame) -> DataFrame:
        # The purchased product is appended last, so arrays_zip pads its score with null.
        scores = F.arrays_zip(
            F.array_append("choice", F.col("product")), "shared_baskets"
        )
        return (
            df.select("customer_id", F.inline(scores).alias("product", "score"))
            .groupBy("customer_id", "product")
            .agg(
                F.sum("score").alias("score"),
                F.bool_or(F.col("score").isNull()).alias("owned"),
            )
        )

    purchases = filter_purchases(lines).select("customer_id", "description")
    customers = checkpoint(customers)
    customer_ids = customers.select(
        F.col("customer_id").try_cast(purchases.schema["customer_id"].dataType)
    )
    purchases = stage(
        split_by_bloom_filter(
            split_by_bloom_filter(purchases, customer_ids, ["customer_id"])[0],
            product_ids,
            ["description"],
        )[0]
    )
    layout = Layout.of(purchases, ["customer_id"], weight=max_partners + 1)
    customer_products = join_lookup(
        layout.group(purchases, lambda df: df.distinct()), customers, "customer_id"
    )
    candidates = layout.group(
        join_lookup(customer_products, partner_scores, "description"), sum_scores
    ).filter(~F.col("owned"))
    recommendations = get_top_n_per_group(
        candidates, "customer_id", [F.desc("score"), "product"], offers
    )
    return recommendations.join(product_ids, "product").select(
        "customer_id", "place", "description", "score"
    )


def _count_baskets(items: DataFrame, slice_products: int) -> DataFrame:
    """Return size statistics: one row per large basket, and one with a null ``invoice_no`` aggregating the rest."""
    basket_size = F.col("size")
    basket_sizes = items.groupBy("invoice_no").agg(F.count("*").alias("size"))
    return stage(
        basket_sizes.groupBy(
            F.when(basket_size > slice_products, F.col("invoice_no")).alias(
                "invoice_no"
            )
        ).agg(
            F.count("*").alias("baskets"),
            F.sum(basket_size).alias("size"),
            F.sum(basket_size * F.least(basket_size, F.lit(slice_products))).alias(
                "meetings"
            ),
        )
    )


def _count_lines(items: DataFrame) -> DataFrame:
    """Count each product's ``lines`` per large basket, aggregating other baskets into one row with a null ``size``."""
    large_basket_id = F.when(F.col("size").isNotNull(), F.col("invoice_no")).alias(
        "invoice_no"
    )
    return stage(
        items.groupBy("description", large_basket_id, "size").agg(
            F.count("*").alias("lines")
        )
    )


def _encode_frequent_products(
    line_counts: DataFrame, min_baskets: int
) -> tuple[DataFrame, int]:
    """Return the frequent products, each with its line count, skipped baskets and unique ``code``, and their count.

    The most frequent products get the smallest codes. ``code % min_baskets`` is the number of skipped baskets.
    """
    large_basket_items = line_counts.filter(F.col("size").isNotNull())
    largest_baskets = get_top_n_per_group(
        large_basket_items, "description", [F.desc("size"), "invoice_no"], min_baskets
    )
    skipped_baskets = largest_baskets.filter(F.col("place") < min_baskets).groupBy(
        "description"
    )
    frequent = (
        line_counts.groupBy("description")
        .agg(F.sum("lines").alias("lines"))
        .filter(F.col("lines") >= min_baskets)
    )
    ranked, product_count = add_row_numbers(frequent, [F.desc("lines"), "description"])
    products = ranked.join(
        skipped_baskets.agg(F.collect_list("invoice_no").alias("sits_out")),
        "description",
        "left",
    )
    products = products.withColumn("sits_out", F.coalesce("sits_out", F.array()))
    code = F.col("place") * min_baskets + F.size("sits_out")
    code_type = "int" if (product_count + 1) * min_baskets < 2**31 else "long"
    return stage(products.withColumn("code", code.cast(code_type))), product_count


def _join_products(items: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Join items to products, broadcasting the best sellers. The long tail uses a shuffle hash join to avoid a sort."""
    if count <= BROADCAST_PRODUCTS:
        return items.join(F.broadcast(products), "description")
    is_top_product = F.col("place") <= BROADCAST_PRODUCTS
    top_products = F.broadcast(products.filter(is_top_product))
    tail_products = products.filter(~is_top_product).hint("shuffle_hash")
    unmatched_items = items.join(top_products, "description", "left_anti")
    return items.join(top_products, "description").unionByName(
        unmatched_items.join(tail_products, "description")
    )


def _build_neighbour_lists(items: DataFrame, count: int) -> DataFrame:
    """List the smaller co-occurring codes per product and tile. A tile is one basket slice or two distinct slices.

    ``at_home`` is true in exactly one tile per product and basket.
    """

    def get_slice_id(code: Column) -> Column:
        return F.pmod(F.xxhash64(code), F.col("slices"))

    code = F.col("code")
    tile_keys = ["invoice_no", "low", "high"]
    tiled_items = items.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    ).withColumns(
        {
            "low": F.least(get_slice_id(code), "other"),
            "high": F.greatest(get_slice_id(code), "other"),
        }
    )
    tiles = (
        repartition_for_row_count(
            tiled_items.select("low", "high", "slices", "lanes", "invoice_no", "code"),
            count,
            *tile_keys,
        )
        .groupBy(*tile_keys, "slices")
        .agg(F.sort_array(F.collect_set(F.struct("code", "lanes"))).alias("members"))
    )
    is_single_slice = F.col("low") == F.col("high")
    neighbours = F.filter(
        "codes",
        lambda other: (other < code)
        & (is_single_slice | (get_slice_id(other) != get_slice_id(code))),
    )
    salt = F.pmod(F.xxhash64(*tile_keys), F.col("lanes"))
    return (
        tiles.withColumn("codes", F.col("members.code"))
        .select("*", F.inline("members"))
        .select(
            "code",
            "lanes",
            salt.alias("lane"),
            is_single_slice.alias("at_home"),
            neighbours.alias("neighbours"),
        )
    )


def _generate_candidate_pairs(
    neighbour_lists: DataFrame, products: DataFrame, min_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the (``code``, ``neighbour``) pairs that may be frequent, and a lookup from code to ``product``.

    A pair's ``count`` covers the shared baskets that neither product skipped. The ``product`` struct holds the
    description and the total basket count.
    """
    may_qualify = F.col("count") + _max_undercount(min_baskets) >= min_baskets
    # Pair each product with itself to count its own baskets.
    neighbours = F.when(
        F.col("at_home"), F.concat("neighbours", F.array("code"))
    ).otherwise(F.col("neighbours"))
    partial_counts = (
        neighbour_lists.select(
            "code", "lanes", "lane", F.explode_outer(neighbours).alias("neighbour")
        )
        .groupBy("code", "lanes", "lane", "neighbour")
        .count()
        .filter((F.col("lanes") > 1) | may_qualify)
    )
    totals = stage(
        partial_counts.groupBy("code", "neighbour")
        .agg(F.sum("count").alias("count"))
        .filter(may_qualify)
    )
    is_self_pair = F.col("code") == F.col("neighbour")
    product = F.struct(
        "description", (F.col("count") + F.size("sits_out")).alias("baskets")
    )
    product_support = stage(
        products.join(totals.filter(is_self_pair), "code").select(
            "code", product.alias("product")
        )
    )
    return totals.filter(~is_self_pair), product_support


def _max_undercount(min_baskets: int) -> Column:
    """Return an upper bound on a pair's uncounted shared baskets: the smaller of its two skipped basket counts."""
    return F.least(F.col("code") % min_baskets, F.col("neighbour") % min_baskets)


def _add_skipped_basket_counts(
    candidates: DataFrame,
    products: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Complete the pair counts by adding baskets that one product skipped and that also contain the other."""

    def build_lookup_keys(baskets: Column, product_alias: str) -> Column:
        return F.transform(
            baskets,
            lambda basket: F.struct(
                basket.alias("invoice_no"), f"{product_alias}.description"
            ),
        )

    products_with_skips = products.filter(F.size("sits_out") > 0)
    skipped_by_other_only = F.array_except("other.sits_out", "one.sits_out")
    lookup_keys = F.concat(
        build_lookup_keys(F.col("one.sits_out"), "other"),
        build_lookup_keys(skipped_by_other_only, "one"),
    )
    missed_counts = (
        _join_pair_products(
            candidates.filter(_max_undercount(min_baskets) > 0), products_with_skips
        )
        .select("pair.code", "pair.neighbour", F.inline(lookup_keys))
        .join(large_basket_items, ["invoice_no", "description"], "left_semi")
        .groupBy("code", "neighbour")
        .agg(F.count("*").alias("missed"))
    )
    shared_baskets = (F.col("count") + F.coalesce("missed", F.lit(0))).alias(
        "shared_baskets"
    )
    return candidates.join(missed_counts, ["code", "neighbour"], "left").select(
        "code", "neighbour", shared_baskets
    )


def _join_pair_products(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Join each ``pair`` to its products as ``one`` and ``other``. No column is renamed, so both joins share a scan."""
    return (
        pairs.alias("pair")
        .join(products.alias("one"), F.col("pair.code") == F.col("one.code"))
        .join(products.alias("other"), F.col("pair.neighbour") == F.col("other.code"))
    )


def _describe_pairs(
    pairs: DataFrame, products: DataFrame, total_baskets: int
) -> DataFrame:
    product_a = F.least("one.product", "other.product")
    product_b = F.greatest("one.product", "other.product")
    lift_denominator = product_a["baskets"].cast("double") * product_b["baskets"]
    return _join_pair_products(pairs, products).select(
        product_a["description"].alias("product_a"),
        product_b["description"].alias("product_b"),
        "shared_baskets",
        product_a["baskets"].alias("baskets_a"),
        product_b["baskets"].alias("baskets_b"),
        (F.col("shared_baskets") * float(total_baskets) / lift_denominator).alias(
            "lift"
        ),
    )

"""Jobs that analyse product pricing, seasonality, returns and cross-selling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.amounts import as_doubles
from tillroll.operators import (
    baskets,
    price_advice,
    pricing,
    products,
    returns,
    segments,
)
from tillroll.operators.rfm import compute_rfm
from tillroll.plans.inputs import (
    load_catalog,
    load_cleaned_lines,
    load_segment_labels,
    load_materialised_lines,
)
from tillroll.sources.tables import OutputFolder


def price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units sold by product and price point."""
    return as_doubles(pricing.units_by_price(load_cleaned_lines(spark, data_dir)))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity and recommend discount or premium pricing."""
    return as_doubles(
        pricing.product_elasticities(
            pricing.units_by_price(load_cleaned_lines(spark, data_dir))
        )
    )


def category_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category, pooling products that individually have few price points."""
    return pricing.category_elasticities(
        load_cleaned_lines(spark, data_dir), load_catalog(spark, data_dir)
    )


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's lift in daily units sold when priced below its list price."""
    return as_doubles(
        pricing.promotion_effects(
            load_cleaned_lines(spark, data_dir), load_catalog(spark, data_dir)
        )
    )


def price_optimization(
    spark: SparkSession,
    data_dir: str,
    max_change: float = price_advice.MAX_PRICE_CHANGE,
    cost_share: float = 0.0,
) -> DataFrame:
    """Recommend a price for each product, with the expected change in units and revenue."""
    lines = load_cleaned_lines(spark, data_dir)
    return price_advice.recommend_prices(
        lines, load_catalog(spark, data_dir), max_change, cost_share
    )


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's gross revenue, net revenue and unit return rate."""
    return as_doubles(
        products.aggregate_returns_by_product(load_cleaned_lines(spark, data_dir))
    )


def return_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each return to its original purchases, and write the purchases with quantities net of returns."""
    match_result = returns.match_returns(load_cleaned_lines(spark, data_dir))
    OutputFolder(spark, output_dir).write("kept_purchases", match_result.kept_purchases)
    return as_doubles(match_result.matches)


def peak_season_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's November uplift in daily demand for peak-season inventory planning."""
    return as_doubles(
        products.compute_november_uplift(load_cleaned_lines(spark, data_dir))
    )


def cross_sell_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = baskets.MIN_BASKETS
) -> DataFrame:
    """Find product pairs that are frequently bought together."""
    return baskets.find_frequent_pairs(load_cleaned_lines(spark, data_dir), min_baskets)


def cross_sell_offers(
    spark: SparkSession, data_dir: str, offers: int = baskets.OFFERS
) -> DataFrame:
    """Recommend products to each loyal customer based on items frequently bought with their past purchases."""
    lines = load_materialised_lines(spark, data_dir, without=["stock_code", "country"])
    customer_segments = segments.with_segment_names(
        compute_rfm(lines), load_segment_labels(spark, data_dir)
    )
    loyal_customers = customer_segments.filter(
        F.col("segment_name") == segments.LOYAL
    ).select("customer_id")
    return baskets.recommend_products(
        lines,
        baskets.find_frequent_pairs(lines, stored=True),
        loyal_customers,
        offers=offers,
    )

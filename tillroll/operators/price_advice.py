"""Price recommendations for each product, based on the price elasticity of its daily demand.

Demand is measured per selling day because total units at a price mostly reflect how long that price was in effect.
Each product's elasticity is shrunk towards its category's using precision weighting. A price changes only when the
resulting elasticity is credibly negative.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import safe_divide
from tillroll.functions.dates import invoice_day
from tillroll.operators.cleaning import filter_purchases
from tillroll.operators.joins import join_lookup
from tillroll.operators.pricing import listed_products
from tillroll.schema import UNKNOWN_CODE, require_columns
from tillroll.settings import validate_fraction
from tillroll.workspace import checkpoint

MAX_PRICE_CHANGE = 0.2
# Prior standard deviation of product elasticities around their category's elasticity.
CATEGORY_PRIOR_STDDEV = 0.5
# Residual variance floor for log daily units, to avoid overconfidence when a few days fit well by chance.
MIN_NOISE = 0.05
# An elasticity counts as negative beyond this many standard errors below 0 (one-sided 95% level).
CREDIBLE_Z_SCORE = 1.645


def recommend_prices(
    lines: DataFrame,
    catalog_df: DataFrame,
    max_change: float = MAX_PRICE_CHANGE,
    cost_share: float = 0.0,
) -> DataFrame:
    """Return the profit-maximising price and its expected effect for each listed or sold stock code.

    Demand is assumed linear around the current price, which is the list price or else the mean price paid. Unit cost
    is ``cost_share`` of that price, so the default maximises revenue. A price moves by at most ``max_change``, and
    never beyond the product's historical price range. It is unchanged when ``basis`` is 'unlisted' (e.g. postage)
    or 'no clear response'.
    """
    validate_fraction("max_change", max_change)
    if cost_share != 0:
        validate_fraction("cost_share", cost_share)
    listed_df = listed_products(catalog_df).withColumn("listed", F.lit(True))
    products_df = checkpoint(
        _compute_price_regression_stats(lines).join(listed_df, "stock_code", "full")
    )
    list_price = F.when(F.col("list_price") > 0, F.col("list_price").cast("double"))
    products_df = _with_elasticity(products_df).withColumn(
        "current_price", F.coalesce(list_price, F.round("mean_price", 4))
    )

    current_price = F.col("current_price")
    elasticity = F.col("elasticity")
    lower_bound = F.greatest(
        F.least("lowest_price", current_price), current_price * (1 - max_change)
    )
    upper_bound = F.least(
        F.greatest("highest_price", current_price), current_price * (1 + max_change)
    )
    basis = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(elasticity + CREDIBLE_Z_SCORE * F.col("elasticity_error") < 0, "measured")
        .otherwise("no clear response")
    )
    optimal_price = (
        current_price * (1 + cost_share - F.try_divide(F.lit(1), elasticity)) / 2
    )
    clamped_price = F.round(
        F.greatest(lower_bound, F.least(optimal_price, upper_bound)), 4
    )
    recommended_price = F.when(basis == "measured", clamped_price).otherwise(
        current_price
    )

    price_change = F.col("recommended_price") / current_price - 1
    units_change = F.greatest(
        F.coalesce(elasticity * price_change, F.lit(0.0)), F.lit(-1.0)
    )
    return products_df.withColumn("recommended_price", recommended_price).select(
        "stock_code",
        "category",
        F.coalesce("observations", F.lit(0)).alias("observations"),
        "elasticity",
        "own_weight",
        basis.alias("basis"),
        "current_price",
        "recommended_price",
        F.when(price_change < 0, "lower")
        .when(price_change > 0, "raise")
        .otherwise("hold")
        .alias("advice"),
        units_change.alias("expected_units_change"),
        ((1 + price_change) * (1 + units_change) - 1).alias("expected_revenue_change"),
    )


def _compute_price_regression_stats(lines: DataFrame) -> DataFrame:
    """Compute sums of squares per stock code for regressing log units on log price, with one point per day and price.

    Undated purchases count towards the price statistics but are excluded from the daily demand regression.
    """
    require_columns(lines, "stock_code", "invoice_date")
    purchases_df = filter_purchases(lines).filter(F.col("stock_code") != UNKNOWN_CODE)
    daily_units_df = purchases_df.groupBy(
        "stock_code", invoice_day(), "unit_price"
    ).agg(F.sum("quantity").alias("units"))
    price = F.col("unit_price").cast("double")
    log_units = F.log("units")
    log_price = F.when(F.col("ds").isNotNull(), F.log(price))
    return daily_units_df.groupBy("stock_code").agg(
        F.count("ds").alias("observations"),
        F.min(price).alias("lowest_price"),
        F.max(price).alias("highest_price"),
        safe_divide(F.sum(price * F.col("units")), F.sum("units")).alias("mean_price"),
        F.when(
            F.min(log_price) < F.max(log_price), F.regr_sxx(log_units, log_price)
        ).alias("price_variation"),
        F.regr_sxy(log_units, log_price).alias("covariation"),
        F.regr_syy(log_units, log_price).alias("units_variation"),
    )


def _with_elasticity(products_df: DataFrame) -> DataFrame:
    """Add ``elasticity``, its standard error, and ``own_weight``, the weight of the product-level estimate.

    The prior falls back to the shop-wide estimate if the category is missing or has no price variation.
    """
    product_slope = safe_divide("covariation", "price_variation")
    residual_variance = safe_divide(
        F.col("units_variation") - product_slope * F.col("covariation"),
        F.col("observations") - 2,
    )
    slope_variance = safe_divide(
        F.greatest(F.coalesce(residual_variance, F.lit(1.0)), F.lit(MIN_NOISE)),
        "price_variation",
    )

    price_variation = F.col("price_variation")
    pooled_stats = {
        "slope": safe_divide(F.sum("covariation"), F.sum(price_variation)),
        "variance": safe_divide(
            F.sum(slope_variance * price_variation**2), F.sum(price_variation) ** 2
        ),
    }
    agg_exprs = [expr.alias(name) for name, expr in pooled_stats.items()]
    global_stats = products_df.agg(*agg_exprs).first()
    prior, prior_variance = (
        F.coalesce(name, F.lit(global_stats[name])) for name in pooled_stats
    )

    product_weight = F.coalesce(
        CATEGORY_PRIOR_STDDEV**2 / (CATEGORY_PRIOR_STDDEV**2 + slope_variance),
        F.lit(0.0),
    )
    prior_weight = 1 - product_weight
    return join_lookup(
        products_df, products_df.groupBy("category").agg(*agg_exprs), "category", "left"
    ).withColumns(
        {
            "elasticity": prior
            + product_weight * (F.coalesce(product_slope, prior) - prior),
            "elasticity_error": F.sqrt(
                prior_weight * CATEGORY_PRIOR_STDDEV**2
                + prior_weight**2 * prior_variance
            ),
            "own_weight": product_weight,
        }
    )

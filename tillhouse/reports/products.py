"""Product reports: revenue rankings, price history, market basket analysis and entity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, month_key, month_of
from tillhouse.functions.measures import as_total, safe_divide, total
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import collect_baskets, find_frequent_pairs
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import top_n_per_group, with_running_totals
from tillhouse.operators.star import most_frequent
from tillhouse.reports.dashboard import TOP_LIST_SIZE
from tillhouse.runtime.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def top_products_by_country_month(
    fact_df: DataFrame, products_df: DataFrame, top_n: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the top product descriptions by revenue for each country and month."""
    group_cols = ["country", "month"]
    descriptions_df = products_df.select("stock_code", "description").dropna()
    sales_df = fact_df.withColumn("month", month_of("date_key"))
    code_revenue_df = sales_df.groupBy(*group_cols, "stock_code").agg(
        total("revenue").alias("revenue")
    )
    joined_df = lookup_join(
        code_revenue_df, descriptions_df, ["stock_code"], spread_by="month"
    )
    revenue_df = joined_df.groupBy(*group_cols, "description").agg(
        total("revenue").alias("revenue")
    )
    top_df = top_n_per_group(
        revenue_df, group_cols, top_n, [F.desc("revenue"), "description"]
    )
    return top_df.select(
        "country",
        month_key("month").alias("month_key"),
        "place",
        "description",
        "revenue",
    )


def abc_classes(fact_df: DataFrame) -> DataFrame:
    """Rank all products by revenue and classify each as A, B or C by the share of higher-ranked products."""
    revenue_df = fact_df.groupBy("stock_code").agg(total("revenue").alias("revenue"))
    measures = {"place": F.lit(1), "cumulative": F.col("revenue")}
    ranked_df = with_running_totals(
        revenue_df, measures, [F.desc("revenue"), "stock_code"]
    )

    preceding_total = as_total(F.col("cumulative") - F.col("revenue"))
    grand_total = as_total(F.col("cumulative_total"))
    class_exprs = [
        F.when((grand_total > 0) & (preceding_total * 100 < grand_total * pct), name)
        for name, pct in ABC_PERCENTAGES.items()
    ]
    return ranked_df.select(
        "stock_code",
        "place",
        "revenue",
        as_total(F.col("cumulative")).alias("cumulative_revenue"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def price_history(staged_df: DataFrame, min_run_days: int = 5) -> DataFrame:
    """Build an SCD Type 2 history of each product's effective price.

    The daily price is the one on the most lines, with ties going to the lowest. A price takes effect on the first of
    ``min_run_days`` consecutive sale days at that price, so a brief discount or entry error creates no version.
    Products with no such run fall back to their most frequent daily price. The first version starts on the first
    sale date, and ``valid_to`` is the start date of the next version, or null for the current one.
    """
    price_counts_df = staged_df.groupBy(
        "stock_code", day_of("invoice_date").alias("day"), "unit_price"
    ).count()
    daily_df = price_counts_df.groupBy("stock_code", "day").agg(
        most_frequent("unit_price", "count").alias("unit_price")
    )
    product_window = Window.partitionBy("stock_code")
    date_window = product_window.orderBy("day")
    price_window = Window.partitionBy("stock_code", "unit_price")
    run_id = F.row_number().over(date_window) - F.row_number().over(
        price_window.orderBy("day")
    )
    runs = daily_df.withColumn("run", run_id).groupBy("stock_code", "unit_price", "run")
    runs = runs.agg(F.min("day").alias("day"), F.count("*").alias("days"))

    is_stable = F.col("days") >= min_run_days
    modal_price = F.min_by(
        "unit_price", F.struct(-F.col("all_days"), "unit_price")
    ).over(product_window)
    is_effective = F.when(
        F.bool_or(is_stable).over(product_window), is_stable
    ).otherwise(F.col("unit_price") == modal_price)
    run_stats_df = runs.withColumn("all_days", F.sum("days").over(price_window))
    effective_df = run_stats_df.withColumns(
        {"prevails": is_effective, "first_day": F.min("day").over(product_window)}
    ).filter("prevails")
    lagged_df = effective_df.withColumn(
        "previous_price", F.lag("unit_price").over(date_window)
    )
    return lagged_df.filter("unit_price IS DISTINCT FROM previous_price").select(
        "stock_code",
        F.row_number().over(date_window).alias("version_no"),
        "unit_price",
        "previous_price",
        F.nvl2("previous_price", "day", "first_day").alias("valid_from"),
        F.lead("day").over(date_window).alias("valid_to"),
    )


def basket_pairs(staged_df: DataFrame, min_orders: int = 5) -> DataFrame:
    """Find product pairs on at least ``min_orders`` invoices, with confidence in both directions and lift."""
    baskets = collect_baskets(staged_df, "invoice_no", "stock_code", min_orders)
    pairs_df = materialize(find_frequent_pairs(baskets))
    for side, other_side in (("low", "high"), ("high", "low")):
        products_df = baskets.items.select(
            F.col("rank").alias(side),
            F.struct("item", "baskets").alias(f"{side}_product"),
        )
        pairs_df = lookup_join(pairs_df, products_df, [side], spread_by=other_side)

    item_a = F.least("low_product", "high_product")
    item_b = F.greatest("low_product", "high_product")
    pair_count = F.col("count")
    return pairs_df.select(
        item_a["item"].alias("code_a"),
        item_b["item"].alias("code_b"),
        pair_count.alias("pair_orders"),
        safe_divide(pair_count, item_a["baskets"]).alias("confidence_a"),
        safe_divide(pair_count, item_b["baskets"]).alias("confidence_b"),
        safe_divide(
            pair_count * float(baskets.total),
            item_a["baskets"].cast("double") * item_b["baskets"],
        ).alias("lift"),
    )


def frequent_product_sets(
    staged_df: DataFrame, min_orders: int = 10, min_support: float = 0.002
) -> DataFrame:
    """Find itemsets of two or more products on at least ``min_orders`` invoices and ``min_support`` of all invoices."""
    baskets = collect_baskets(
        staged_df, "invoice_no", "stock_code", min_orders, min_support
    )
    return find_frequent_itemsets(baskets).select(
        F.col("items").alias("stock_codes"),
        F.size("items").alias("set_size"),
        F.col("count").alias("order_count"),
        safe_divide(F.col("count"), F.lit(baskets.total)).alias("support"),
    )


def group_stock_codes_by_description(staged_df: DataFrame) -> DataFrame:
    """Group stock codes linked transitively by shared descriptions, identifying each group by its lowest code."""
    code_descriptions_df = materialize(
        staged_df.groupBy("stock_code", "description").agg(
            total("revenue").alias("revenue")
        )
    )
    non_blank_df = code_descriptions_df.filter(F.trim("description") != "")
    # Linking each code to the lowest code with its description gives the same components as linking every pair.
    min_codes_df = non_blank_df.groupBy("description").agg(
        F.min("stock_code").alias("lowest")
    )
    edges_df = lookup_join(
        non_blank_df, min_codes_df, ["description"], spread_by="stock_code"
    ).select("stock_code", "lowest")
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "stock_code"
    )

    group_code: Column = F.coalesce("root", "stock_code").alias("group_code")
    code_revenue_df = code_descriptions_df.groupBy("stock_code").agg(
        total("revenue").alias("revenue")
    )
    members_df = code_revenue_df.join(components_df, "stock_code", "left").select(
        "stock_code", group_code, "revenue"
    )
    group_totals_df = members_df.groupBy("group_code").agg(
        F.count("*").alias("group_size"), total("revenue").alias("group_revenue")
    )
    joined_df = lookup_join(
        members_df, group_totals_df, ["group_code"], spread_by="stock_code"
    )
    return joined_df.select("stock_code", "group_code", "group_size", "group_revenue")

"""Products that belong together, and products left in the cart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def product_name(name: Column) -> Column:
    """One spelling for a product: lower case, no blanks around it and single ones inside."""
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")


def positive(metric: str) -> Column:
    """Above 0, and a number: NaN isn't."""
    return (F.col(metric) > 0) & ~F.isnan(metric)


def products_together(products: DataFrame, store: Callable[[DataFrame], DataFrame], part: int = 100) -> DataFrame:
    """Pairs of products that share sessions: how many sessions and purchases, and how much more often than by chance.

    A session with many products is cut into parts of about ``part``, and every two of its parts meet
    in a task of their own, so that no task pairs up a whole large session.  ``store`` writes the
    sessions' products and reads them back, because several counts need them.
    """
    session = ["client_id", "session_id"]
    items = products.groupBy(*session, product_name(F.col("product_name")).alias("product"))
    items = store(items.agg(F.max(positive("item_quantity")).alias("bought")))
    n_sessions = items.select(*session).distinct().count()

    parts = F.ceil(F.count(F.lit(1)) / part).cast("int")
    sized = items.join(items.groupBy(*session).agg(parts.alias("parts")), session)
    sized = sized.withColumn("own", F.pmod(F.xxhash64("product"), F.col("parts")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    one = sized.select(*session, F.col("own").alias("i"), others.alias("k"), F.col("product").alias("product_a"), F.col("bought").alias("a"))
    two = sized.select(*session, others.alias("i"), F.col("own").alias("k"), F.col("product").alias("product_b"), F.col("bought").alias("b"))
    pairs = one.join(two, [*session, "i", "k"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("a") & F.col("b")).alias("purchases")
    )
    having = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.join(having.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
    pairs = pairs.join(having.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
    lift = F.col("sessions") * F.lit(float(n_sessions)) / (F.col("n_a") * F.col("n_b").cast("double"))
    return pairs.select("product_a", "product_b", "sessions", "purchases", lift.alias("lift"))


def abandoned_carts(products: DataFrame) -> DataFrame:
    """What each visitor put in the cart after last buying that product, or without ever buying it.

    Rows are grouped by visitor and product, so a visitor with very many rows is spread over its products.
    ``UNKNOWN`` stands for many visitors and is left out.
    """
    rows = products.where("client_id != 'UNKNOWN'").select(
        "client_id",
        product_name(F.col("product_name")).alias("product"),
        "date_hour_minute",
        F.when(positive("quantity_added_to_cart"), F.col("quantity_added_to_cart")).alias("added"),
        F.when(positive("item_quantity"), F.col("date_hour_minute")).alias("bought_at"),
    )
    rows = rows.where("added IS NOT NULL OR bought_at IS NOT NULL")
    bought = rows.groupBy("client_id", "product").agg(F.max("bought_at").alias("last_bought"))
    left = rows.where("added IS NOT NULL").join(bought, ["client_id", "product"])
    left = left.where("last_bought IS NULL OR date_hour_minute > last_bought")
    return left.groupBy("client_id", "product").agg(
        F.sum("added").alias("quantity"), F.max("date_hour_minute").alias("last_added")
    )

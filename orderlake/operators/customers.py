"""Customers across their orders: who is one person, how valuable each is, and what
they buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.contacts import email_is_plausible, normalized_email, phone_is_valid
from orderlake.operators.graph import components
from orderlake.operators.predicates import completed_sales
from orderlake.operators.windows import running_total
from orderlake.sources.layers import saved


def _contacts() -> Column:
    """A row's valid contacts: the normalized email, and the digits of the phone."""
    email = F.when(email_is_plausible("email"), F.concat(F.lit("e"), normalized_email("email")))
    phone = F.when(phone_is_valid("phone"), F.concat(F.lit("p"), F.regexp_replace("phone", "[^0-9]", "")))
    return F.array_compact(F.array(email, phone))


def link_customer_ids(raw: DataFrame) -> DataFrame:
    """Every customer id with the person behind it: ``customer_id``, ``person_id``
    (the person's smallest id) and ``id_count`` (how many ids the person has).

    Two ids are one person if they share a valid email or phone, directly or through
    other ids. Rows are reduced to distinct pairs of id and contact first, and each id
    is linked to the smallest id of its contact alone, so a contact that very many ids
    share gives as many links as ids, never all pairs.
    """
    known = raw.where("customer_id is not null")
    pairs = saved(known.select("customer_id", F.explode(_contacts()).alias("contact")).distinct(), "customer_contacts")
    shared = pairs.groupBy("contact").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    people = saved(components(pairs.join(shared, "contact").select(F.col("customer_id").alias("a"), "b")), "linked_customers")
    ids = known.select("customer_id").distinct().join(people.withColumnRenamed("node", "customer_id"), "customer_id", "left")
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    return ids.join(sizes, "component", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"), F.coalesce("ids", F.lit(1).cast("bigint")).alias("id_count")
    )


def customer_rfm_scores(clean: DataFrame, steps: int = 5) -> DataFrame:
    """Scores of every customer from 1 (worst) to ``steps`` for how recently, how
    often and for how much they bought.

    A score counts the customers with a strictly worse value, so equal values score
    equally. The counts are running totals over the distinct values, which no single
    task has to hold.
    """
    sales = completed_sales(clean).where("customer_id is not null")
    bought = sales.groupBy("customer_id").agg(
        F.max("order_date").alias("latest"), F.count(F.lit(1)).alias("frequency"), F.sum("amount").alias("monetary")
    )
    bought = saved(bought, "customer_values")
    customers, last = bought.agg(F.count(F.lit(1)), F.max("latest").cast("string")).first()
    scored = bought.withColumn("recency_days", F.datediff(F.lit(last).cast("date"), "latest"))
    for value, name in (("recency_days", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        worst_first = F.col(value).desc() if value == "recency_days" else F.col(value).asc()
        values = scored.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
        worse = running_total(values, [worst_first], "n", "worse").select(value, "worse")
        score = (F.floor(F.col("worse") * steps / F.lit(customers)) + 1).cast("int")
        scored = scored.join(worse, value).withColumn(name, score).drop("worse")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def products_bought_together(clean: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of products that at least one in ``one_in`` customers bought both of,
    with ``lift``, how much more often than by chance.

    Products too rare to be in such a pair go first. Customers who bought the same
    products are then counted as one set, so pairs are formed once per set, however
    many customers share it.
    """
    product = F.trim(F.lower("product_name")).alias("product")
    bought = completed_sales(clean).where("customer_id is not null and product_name is not null").select("customer_id", product)
    bought = saved(bought.distinct(), "customer_products")
    customers = bought.select("customer_id").distinct().count()
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") * one_in >= customers)
    buyers = saved(buyers, "product_buyers")
    sets = bought.join(buyers, "product").groupBy("customer_id").agg(F.array_sort(F.collect_list("product")).alias("products"))
    sets = sets.where(F.size("products") > 1).groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    first = sets.select("products", "n", F.posexplode("products").alias("at", "product_a"))
    pairs = first.select("product_a", "n", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    both = pairs.groupBy("product_a", "product_b").agg(F.sum("n").alias("customers_both")).where(F.col("customers_both") * one_in >= customers)
    a, b = (buyers.select(F.col("product").alias(f"product_{x}"), F.col("buyers").alias(f"customers_{x}")) for x in "ab")
    lift = F.col("customers_both") * F.lit(customers) / (F.col("customers_a") * F.col("customers_b"))
    joined = both.join(a, "product_a").join(b, "product_b")
    return joined.select("product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))

"""Tables for reporting and sharing: order facts, and customers with masked personal data."""

from __future__ import annotations

import datetime as dt
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import catalog, sinks
from lakeload.plans import ingest
from lakeload.sources.landing import LandingZone

PERSONAL_COLUMNS = ("customer_name", "email", "phone", "address")


def order_facts(orders: DataFrame, lines: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """One row per order with its customer, nation and line totals.

    Lines are summed up by order before anything is joined, so the joins neither repeat an order nor
    carry single lines. Orders without lines count 0 of them and have NULL sums; those without a
    known customer keep their key alone.
    """
    totals = lines.groupBy(F.col("l_orderkey").alias("order_key")).agg(
        F.count("*").alias("lines"), F.sum("l_quantity").alias("quantity"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
    )
    people = customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left").select(
        F.col("c_custkey").alias("customer_key"), F.col("c_name").alias("customer_name"), F.col("c_mktsegment").alias("segment"),
        F.col("n_name").alias("nation"),
    )
    facts = orders.select(
        F.col("o_orderkey").alias("order_key"), F.to_date("o_orderdate").alias("order_date"), F.col("o_custkey").alias("customer_key"),
        F.col("o_totalprice").cast("double").alias("total_price"),
    )
    return facts.join(totals, "order_key", "left").join(people, "customer_key", "left").select(
        "order_key", "order_date", "customer_key", "customer_name", "segment", "nation", "total_price",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), F.col("quantity").cast("double").alias("quantity"),
        F.col("revenue").cast("double").alias("revenue"),
    )


def build_order_facts(spark: SparkSession, source_dir: str, database: str = "gold", table: str = "order_facts") -> DataFrame:
    """Write the facts of all orders as a table, replacing the previous one, and return it."""
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    catalog.create_database(spark, database)
    facts = order_facts(*map(read, ("orders", "lineitem", "customer", "nation")))
    sinks.write_table(facts, f"{database}.{table}", "overwrite", path=ingest.table_location(spark, database, table))
    return spark.table(f"{database}.{table}")


ORDER_FACTS_SQL = """
SELECT o_orderkey AS order_key, CAST(o_orderdate AS DATE) AS order_date, o_custkey AS customer_key, c_name AS customer_name,
       c_mktsegment AS segment, n_name AS nation, o_totalprice AS total_price, COUNT(l_orderkey) AS lines,
       CAST(SUM(l_quantity) AS DOUBLE) AS quantity, SUM(l_extendedprice * (1 - l_discount)) AS revenue
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey LEFT JOIN customer ON c_custkey = o_custkey
     LEFT JOIN nation ON n_nationkey = c_nationkey
GROUP BY ALL
"""


def pseudonym(value: Column, secret: str) -> Column:
    """The same 64 digits for texts that differ only in outer spaces and tabs or in the case of A to Z.

    Without the secret they can neither be reversed nor recomputed. NULL and blank texts give NULL.
    """
    plain = F.translate(F.btrim(value, F.lit(" \t")), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain != "", F.sha2(F.concat(F.lit(secret), plain), 256))


def publish_masked_customers(
    spark: SparkSession, source_dir: str, secret: str, *, load_date: dt.date | str | None = None,
    columns: Sequence[str] = PERSONAL_COLUMNS, database: str = "published", table: str = "customer_masked",
) -> DataFrame:
    """Write the consolidated customers with pseudonyms for personal data, and return the table.

    Rows of one person can still be matched, within and across sources. Values are masked before
    anything is written, so no file of the table holds a plain one.
    """
    rows = ingest.consolidated_rows(LandingZone(spark, source_dir), load_date)
    masked = rows.withColumns({c: pseudonym(F.col(c), secret) for c in columns})
    catalog.create_database(spark, database)
    name = f"{database}.{table}"
    sinks.write_table(masked, name, "overwrite", path=ingest.table_location(spark, database, table), partition_by=["load_dt"])
    return spark.table(name)

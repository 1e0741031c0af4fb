"""Entity resolution for customer accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import normalize_text
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import drop_nulls
from tillstar.sources.landed import read_raw_table

MIN_PHONE_DIGITS = 7


def normalize_contacts(customers: DataFrame) -> DataFrame:
    """Return each customer's distinct valid emails and phone numbers, normalized, as `contact`.

    A valid email has exactly one @ with text on both sides. Phone numbers are stripped to digits
    and dropped as placeholders if they are too short or all zeros.
    """
    email = normalize_text("email")
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    valid_contacts = F.array(
        F.when(email.rlike(r"\A[^@]++@[^@]++\z"), email),
        F.when(
            (F.length(phone_digits) >= MIN_PHONE_DIGITS) & phone_digits.rlike("[1-9]"),
            phone_digits,
        ),
    )
    contacts_df = customers.select(
        "customer_id", F.explode(valid_contacts).alias("contact")
    )
    return drop_nulls(contacts_df, "customer_id", "contact").distinct()


def group_linked_accounts(customers: DataFrame) -> DataFrame:
    """Group customers by shared contacts and return each with its group's lowest id and size.

    Each account is linked to the lowest customer id for each contact rather than pairwise, so a
    widely shared contact adds only one edge per account.
    """
    contacts_df = normalize_contacts(customers)
    shared_contacts_df = (
        contacts_df.groupBy("contact")
        .agg(F.min("customer_id").alias("first_owner"), F.count("*").alias("owners"))
        .filter("owners > 1")
    )
    edges_df = lookup_join(contacts_df, shared_contacts_df, "contact").select(
        "customer_id", "first_owner"
    )
    components_df = connected_components(edges_df)
    component_stats_df = components_df.groupBy("label").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    membership_df = lookup_join(
        components_df, component_stats_df, "label"
    ).withColumnRenamed("node", "customer_id")
    return (
        drop_nulls(customers, "customer_id")
        .select("customer_id")
        .distinct()
        .join(membership_df, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(lowest, customer_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts linked directly or transitively by shared emails or phone numbers."""
    return group_linked_accounts(read_raw_table(spark, data_dir, "customers"))

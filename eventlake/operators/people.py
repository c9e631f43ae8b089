"""People behind the accounts: which accounts are one person's, and where personal data lies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.frames import count_where
from eventlake.functions.graphs import components
from eventlake.session import ensure_checkpoint_dir

PERSONAL_DATA = {
    "email": r"[\p{L}0-9._%+-]@([\p{L}0-9-]+\.)+\p{L}{2}",
    "phone": r"(^|[^0-9])(\+1 [0-9]{3} [0-9]{4} [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{4}-[0-9]{4})([^0-9]|$)",
}


def linked_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every account that ever existed with the person it belongs to: the smallest id among all
    accounts that it is linked with by a shared email address, directly or through others.

    Addresses count without case and surrounding spaces, former ones too; a missing or empty one
    links nothing. Each address ties its accounts to the smallest of them, never to each other, so a
    widely shared address costs one link per account.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    named = changes.select("id", F.explode(F.array("before.email", "after.email")).alias("email"))
    email = F.lower(F.trim("email"))
    held = accounts.select("id", "email").unionByName(named).select(
        "id", F.when(email != "", email).alias("email")).distinct().checkpoint()
    emails = held.where("email IS NOT NULL")
    lowest = emails.groupBy("email").agg(F.min("id").alias("low"))
    links = emails.join(lowest, "email").select(F.col("id").alias("a"), F.col("low").alias("b"))
    linked = components(links).withColumnRenamed("component", "person_id")
    people = held.select("id").distinct().join(linked, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("person_id", "id").alias("person_id")).checkpoint()
    totals = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    addresses = lowest.join(people, F.col("low") == F.col("id")).groupBy("person_id").agg(F.count(F.lit(1)).alias("emails"))
    return people.join(totals, "person_id").join(addresses, "person_id", "left").select(
        "id", "person_id", "accounts", F.coalesce("emails", F.lit(0)).cast("bigint").alias("emails"))


def text_fields(schema: T.StructType, prefix: str = "") -> list[str]:
    """Names of all string columns, those inside structs with their path."""
    found = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StringType):
            found.append(prefix + field.name)
        elif isinstance(field.dataType, T.StructType):
            found += text_fields(field.dataType, f"{prefix}{field.name}.")
    return found


def personal_data_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Which text columns of each table hold email addresses or phone numbers, and in how many rows.

    Struct fields are searched one by one and JSON as plain text. Each table is scanned once, and
    only counters are shuffled.
    """
    found = []
    for table, rows in tables.items():
        counts = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"),
                           count_where(F.col(name).rlike(pattern)).alias("matching_rows"), F.count(name).alias("filled_rows"))
                  for name in text_fields(rows.schema) for kind, pattern in PERSONAL_DATA.items()]
        if counts:
            found.append(rows.agg(F.array(*counts).alias("counts")).select(F.lit(table).alias("table_name"), F.inline("counts")))
    return reduce(DataFrame.unionByName, found).where("matching_rows > 0")


# What linked_accounts returns.
LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE h AS (
    SELECT id, NULLIF(lower(trim(email)), '') AS email FROM accounts
    UNION SELECT id, NULLIF(lower(trim(before.email)), '') FROM account_changes
    UNION SELECT id, NULLIF(lower(trim(after.email)), '') FROM account_changes),
l AS (SELECT DISTINCT a.id AS a, b.id AS b FROM h a JOIN h b USING (email)),
r AS (SELECT DISTINCT id, id AS other FROM h UNION SELECT r.id, l.b FROM r JOIN l ON l.a = r.other),
p AS (SELECT id, MIN(other) AS person_id, COUNT(*) AS accounts FROM r GROUP BY 1)
SELECT p.id, person_id, accounts, (SELECT COUNT(DISTINCT email) FROM r JOIN h ON h.id = r.other WHERE r.id = p.id) AS emails FROM p
"""

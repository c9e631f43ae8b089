"""Account statements from the balance transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.frames import count_where
from eventlake.functions.numeric import money_sum
from eventlake.functions.time import utc_date

# How each type of transaction is named in a statement, and whether it raises or lowers the balance.
MOVEMENTS = {"credit": ("credits", 1), "debit": ("debits", -1), "refund": ("refunds", -1), "payout": ("payouts", -1), "fee": ("fees", -1)}


def account_statements(ledger: DataFrame) -> DataFrame:
    """One row per account, currency and calendar month from the pair's first transaction to its last,
    quiet months included: opening balance, movements by type and closing balance.

    Types are matched exactly; rows of any other type are counted as ``unclassified`` and leave the
    balance alone. Transactions are added up by month before any window sees them, so an account's
    window holds its months, not its transactions.
    """
    names = [name for name, _ in MOVEMENTS.values()]
    months = ledger.groupBy("account_id", "currency", F.trunc(utc_date("created_at"), "month").alias("first")).agg(
        *[money_sum(F.when(F.col("type") == kind, F.col("amount"))).alias(name) for kind, (name, _) in MOVEMENTS.items()],
        count_where(~F.coalesce(F.col("type").isin(*MOVEMENTS), F.lit(False))).alias("unclassified"))
    pair = Window.partitionBy("account_id", "currency").orderBy("first")
    change = sum((F.col(name) * sign for name, sign in MOVEMENTS.values()), F.lit(0))
    balances = months.withColumn("change", change.cast("decimal(22,2)")).select(
        "*", F.sum("change").over(pair).cast("decimal(22,2)").alias("closing"),
        F.coalesce(F.add_months(F.lead("first").over(pair), -1), "first").alias("last"))
    # A month stands for itself and for the quiet months up to the pair's next one.
    every = balances.withColumn("month", F.explode(F.expr("sequence(first, last, interval 1 month)")))
    active = F.col("month") == F.col("first")

    def moved(name: str):
        return F.when(active, F.col(name)).otherwise(F.lit(0)).cast("decimal(22,2)")

    return every.select(
        "account_id", "currency", "month", (F.col("closing") - moved("change")).cast("decimal(22,2)").alias("opening"),
        *[moved(name).alias(name) for name in names], "closing",
        F.when(active, F.col("unclassified")).otherwise(F.lit(0)).cast("bigint").alias("unclassified"))


# What account_statements returns.
ACCOUNT_STATEMENTS_SQL = """
WITH t AS (SELECT account_id, currency, type, amount, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month FROM ledger),
span AS (SELECT account_id, currency, unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS month FROM t GROUP BY 1, 2),
m AS (SELECT s.account_id, s.currency, CAST(s.month AS DATE) AS month,
             COALESCE(SUM(amount) FILTER (WHERE type = 'credit'), 0) AS credits,
             COALESCE(SUM(amount) FILTER (WHERE type = 'debit'), 0) AS debits,
             COALESCE(SUM(amount) FILTER (WHERE type = 'refund'), 0) AS refunds,
             COALESCE(SUM(amount) FILTER (WHERE type = 'payout'), 0) AS payouts,
             COALESCE(SUM(amount) FILTER (WHERE type = 'fee'), 0) AS fees,
             COUNT(t.account_id) FILTER (WHERE type IS NULL OR type NOT IN ('credit', 'debit', 'refund', 'payout', 'fee')) AS unclassified
      FROM span s LEFT JOIN t ON t.account_id = s.account_id AND t.currency = s.currency AND t.month = s.month GROUP BY 1, 2, 3),
b AS (SELECT *, SUM(credits - debits - refunds - payouts - fees) OVER (PARTITION BY account_id, currency ORDER BY month) AS closing FROM m)
SELECT account_id, currency, month, COALESCE(LAG(closing) OVER (PARTITION BY account_id, currency ORDER BY month), 0) AS opening,
       credits, debits, refunds, payouts, fees, closing, unclassified
FROM b
"""

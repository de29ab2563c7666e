"""Open-item accounting of trade receivables: which payment paid which invoice,
and what customers still owe at every month end.

A customer account is known by entity, account and currency. Its payments
settle its invoices oldest first, so each line takes a stretch of the money
invoiced or paid so far, and lines belong together where their stretches meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import to_total
from tallyspark.functions.money import convert_total
from tallyspark.operators import _duck
from tallyspark.schemas import CREDIT, DEBIT
from tallyspark.session import checkpoint_dir

TRADE_RECEIVABLES = "1.1.07."
# Ages in days at which an unpaid invoice moves to the next column.
AGES = (0, 31, 61, 91)

_BOOK = ("entity_id", "account_code", "currency_code")


def receivable_lines(silver: DataFrame, accounts: str = TRADE_RECEIVABLES) -> DataFrame:
    """Invoices (debits) and payments (credits) on the accounts that start with
    ``accounts``. ``book`` holds the customer account; as one value it also
    compares equal where a part is null. Other sides and amounts of 0 or less
    are left out."""
    return (silver.where(F.col("account_code").startswith(accounts) & (F.col("amount_local") > 0)
                         & F.col("entry_type").isin(DEBIT, CREDIT))
            .select(F.struct(*_BOOK).alias("book"), (F.col("entry_type") == CREDIT).alias("is_payment"),
                    "entry_date", "timestamp", "entry_id", "line_number", "amount_local",
                    F.col("exchange_rate_to_usd").alias("rate")))


def _placed(lines: DataFrame) -> DataFrame:
    """Adds the stretch of money from ``start`` to ``end`` that a line takes
    among the invoices or payments of its book.

    Sums run within a day and start from the total of the days before, so a
    busy book is spread over as many tasks as it has days.
    """
    side = ["book", "is_payment"]
    before = Window.partitionBy(*side).orderBy("entry_date").rowsBetween(Window.unboundedPreceding, -1)
    opening = (lines.groupBy(*side, "entry_date").agg(F.sum("amount_local").alias("amount"))
               .select(*side, "entry_date", to_total(F.sum("amount").over(before)).alias("amount"),
                       F.lit(False).alias("is_line")))
    rows = lines.withColumns({"amount": to_total("amount_local"), "is_line": F.lit(True)}).unionByName(
        opening, allowMissingColumns=True)
    day = (Window.partitionBy(*side, "entry_date").orderBy("is_line", "timestamp", "entry_id", "line_number")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("end", to_total(F.sum("amount").over(day))).where("is_line")
            .withColumn("start", to_total(F.col("end") - F.col("amount"))))


def open_item_settlement(silver: DataFrame, accounts: str = TRADE_RECEIVABLES) -> DataFrame:
    """One row per invoice and payment that share money, with the amount, the
    days between them and the exchange result realized in USD.

    Unpaid and unapplied money gives no row; a payment before its invoice gives
    negative days. Lines are sorted by where their stretch starts, over
    partitions of even size however large one book is. From each start to the
    next, money belongs to the last invoice and the last payment begun; what an
    earlier partition began is carried over in one row per partition and book.
    The sorted lines are stored, as the borders of partitions come from a sample.
    """
    checkpoint_dir(silver.sparkSession)
    item = F.struct("entry_id", "line_number", "entry_date", "rate", "end")
    sides = {"invoice": ~F.col("is_payment"), "payment": F.col("is_payment")}
    items = (_placed(receivable_lines(silver, accounts).checkpoint())
             .select("book", "start", *[F.when(own, item).alias(name) for name, own in sides.items()])
             .repartitionByRange("book", "start").withColumn("part", F.spark_partition_id()).checkpoint())

    parts = items.groupBy("part", "book").agg(
        F.min("start").alias("first_start"),
        *[F.max_by(name, F.when(F.col(name).isNotNull(), F.col("start"))).alias(name) for name in sides])
    order = Window.partitionBy("book").orderBy("part")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", "book", F.lead("first_start").over(order).alias("next_start"),
                           *[F.last(name, ignorenulls=True).over(earlier).alias(f"carried_{name}") for name in sides])

    within = Window.partitionBy("part", "book").orderBy("start")
    begun = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = (items.select("part", "book", "start", F.lead("start").over(within).alias("until"),
                        *[F.last(name, ignorenulls=True).over(begun).alias(name) for name in sides])
           .join(carried, ["part", "book"])
           .withColumns({name: F.coalesce(name, f"carried_{name}") for name in sides}))
    # An end is null only where no stretch follows, and least() passes over nulls.
    until = F.least(F.coalesce("until", "next_start"), "invoice.end", "payment.end")
    settled = (met.where("invoice is not null and payment is not null")
               .withColumn("settled_local", to_total(until - F.col("start"))).where("settled_local > 0"))
    return settled.select(
        "book.*", F.col("invoice.entry_id").alias("invoice_entry_id"),
        F.col("invoice.line_number").alias("invoice_line_number"),
        F.col("payment.entry_id").alias("payment_entry_id"),
        F.col("payment.line_number").alias("payment_line_number"), "settled_local",
        F.date_diff("payment.entry_date", "invoice.entry_date").alias("days_to_pay"),
        convert_total("settled_local", F.col("payment.rate") - F.col("invoice.rate")).alias("fx_result_usd"))


def receivables_aging_by_month(silver: DataFrame, accounts: str = TRADE_RECEIVABLES) -> DataFrame:
    """What each customer account owes at every month end, split by age, from its
    first line to the ledger's last month; 0 where nothing is owed.

    As the oldest invoices are paid first, the money owed for at least n days is
    what was invoiced up to n days ago less all payments. So sums by day suffice;
    they are stored once, as the last month is needed before they are used.
    """
    checkpoint_dir(silver.sparkSession)

    def total(is_payment: bool) -> Column:
        return to_total(F.sum(F.when(F.col("is_payment") == is_payment, F.col("amount_local")).otherwise(0)))

    days = (receivable_lines(silver, accounts).groupBy("book", "entry_date")
            .agg(total(False).alias("invoiced"), total(True).alias("paid")).checkpoint())
    last = days.agg(F.max("entry_date")).first()[0]
    months = F.sequence(F.trunc(F.min("entry_date"), "month"), F.trunc(F.lit(last).cast("date"), "month"),
                        F.expr("interval 1 month"))
    asked = (days.groupBy("book").agg(months.alias("months"))
             .select("book", F.explode("months").alias("month"))
             .select("book", F.last_day("month").alias("month_end"), F.explode(F.array(*map(F.lit, AGES))).alias("age"))
             .withColumn("entry_date", F.date_sub("month_end", F.col("age"))))
    so_far = Window.partitionBy("book").orderBy("entry_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (days.unionByName(asked, allowMissingColumns=True)
             .withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("invoiced", "paid")})
             .where("age is not null").groupBy("book", "month_end")
             .agg(F.max(F.when(F.col("age") == 0, F.col("paid"))).alias("paid"),
                  *[F.max(F.when(F.col("age") == age, F.col("invoiced"))).alias(f"invoiced_{age}") for age in AGES]))

    def owed(age: int) -> Column:
        return F.greatest(F.col(f"invoiced_{age}") - F.col("paid"), F.lit(0))

    return known.select(
        "book.*", "month_end", to_total(owed(0)).alias("open_local"),
        to_total(owed(0) - owed(31)).alias("days_0_30"), to_total(owed(31) - owed(61)).alias("days_31_60"),
        to_total(owed(61) - owed(91)).alias("days_61_90"), to_total(owed(91)).alias("days_over_90"),
        to_total(F.greatest(F.col("paid") - F.col("invoiced_0"), F.lit(0))).alias("unapplied_local"))


# The same results stated in DuckDB SQL over the landing tables (test expectations).

_PLACED_SQL = f"""
SELECT *, sum(amount_local) OVER (
           PARTITION BY entity_id, account_code, currency_code, entry_type
           ORDER BY entry_date, "timestamp", entry_id, line_number NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
FROM ({_duck.SILVER_LEDGER})
WHERE account_code LIKE '{TRADE_RECEIVABLES}%' AND amount_local > 0 AND entry_type IN ('DEBIT', 'CREDIT')
"""

# Compares every invoice with every payment of its account.
OPEN_ITEM_SETTLEMENT_SQL = f"""
WITH placed AS ({_PLACED_SQL}),
shared AS (
    SELECT i.entity_id, i.account_code, i.currency_code, i.entry_id AS invoice_entry_id,
           i.line_number AS invoice_line_number, p.entry_id AS payment_entry_id, p.line_number AS payment_line_number,
           (least(i.upto, p.upto) - greatest(i.upto - i.amount_local, p.upto - p.amount_local))::decimal(38,2) AS settled_local,
           cast(p.entry_date - i.entry_date AS integer) AS days_to_pay,
           cast((p.exchange_rate_to_usd - i.exchange_rate_to_usd) * 1000000000000 AS hugeint) AS rate_units
    FROM placed i JOIN placed p USING (entity_id, account_code, currency_code)
    WHERE i.entry_type = 'DEBIT' AND p.entry_type = 'CREDIT'
      AND least(i.upto, p.upto) > greatest(i.upto - i.amount_local, p.upto - p.amount_local)),
results AS (SELECT *, cast(settled_local * 100 AS hugeint) * rate_units AS n FROM shared)
SELECT * EXCLUDE (rate_units, n),
       (cast(sign(n) * ((2 * abs(n) + 1000000000000) // 2000000000000) AS decimal(30,0))
        * cast(0.01 AS decimal(3,2)))::decimal(38,2) AS fx_result_usd
FROM results
"""

# Looks at every invoice again at every month end.
RECEIVABLES_AGING_BY_MONTH_SQL = f"""
WITH placed AS ({_PLACED_SQL}),
ends AS (
    SELECT entity_id, account_code, currency_code, last_day(cast(unnest(generate_series(
               date_trunc('month', min(entry_date)), (SELECT date_trunc('month', max(entry_date)) FROM placed),
               INTERVAL 1 MONTH)) AS date)) AS month_end
    FROM placed GROUP BY 1, 2, 3),
sums AS (
    SELECT e.entity_id, e.account_code, e.currency_code, month_end,
           coalesce(sum(amount_local) FILTER (entry_type = 'DEBIT'), 0) AS invoiced,
           coalesce(sum(amount_local) FILTER (entry_type = 'CREDIT'), 0) AS paid
    FROM ends e JOIN placed p ON p.entity_id = e.entity_id AND p.account_code = e.account_code
                              AND p.currency_code = e.currency_code AND p.entry_date <= month_end
    GROUP BY 1, 2, 3, 4),
unpaid AS (
    SELECT s.*, month_end - entry_date AS age, greatest(least(amount_local, upto - paid), 0) AS owed
    FROM sums s LEFT JOIN placed p ON p.entity_id = s.entity_id AND p.account_code = s.account_code
         AND p.currency_code = s.currency_code AND p.entry_date <= month_end AND p.entry_type = 'DEBIT')
SELECT entity_id, account_code, currency_code, month_end, coalesce(sum(owed), 0)::decimal(38,2) AS open_local,
       coalesce(sum(owed) FILTER (age <= 30), 0)::decimal(38,2) AS days_0_30,
       coalesce(sum(owed) FILTER (age BETWEEN 31 AND 60), 0)::decimal(38,2) AS days_31_60,
       coalesce(sum(owed) FILTER (age BETWEEN 61 AND 90), 0)::decimal(38,2) AS days_61_90,
       coalesce(sum(owed) FILTER (age > 90), 0)::decimal(38,2) AS days_over_90,
       greatest(paid - invoiced, 0)::decimal(38,2) AS unapplied_local
FROM unpaid GROUP BY entity_id, account_code, currency_code, month_end, invoiced, paid
"""

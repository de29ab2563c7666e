"""Journal posting: business events become balanced journal lines.

A posting run takes each event's first delivery, attaches its entity's
functional currency and that day's USD rate, converts the amount to local
currency and back (exact half-up decimals), numbers the entries globally and
chronologically, describes them, expands each into a debit and a credit line
from its posting template, and copies the account attributes on the lines.
Lookups that miss (entity, rate, template, account) fail the job rather than
drop money; Spark broadcasts the master tables by their real size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import strip_upper, ustrip
from tallyspark.functions.money import divide_money, multiply_money, reciprocal_half_up
from tallyspark.operators import _duck
from tallyspark.schemas import CREDIT, DEBIT, MONEY, RATE
from tallyspark.session import checkpoint_dir

USD = "USD"
_QUOTE = "decimal(38,18)"


def _guard(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """Fail the job on the first row where ``bad`` holds. The check is a
    filter, so column pruning cannot drop it."""
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def normalize_fx_rates(quotes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Daily USD multipliers per currency: each quote (read from its shortest
    decimal text) is clamped to its currency's [low, high], inverted when the
    currency is quoted in units per USD, and rounded half up to 12 places;
    USD is added at 1 for every quoted day. A currency without bounds fails.
    Law: usd = local x rate_to_usd."""
    b = bounds.select("currency", F.col("low").cast(_QUOTE).alias("low"),
                      F.col("high").cast(_QUOTE).alias("high"), "inverted")
    joined = quotes.join(b, "currency", "left")
    joined = _guard(joined, F.col("inverted").isNull(),
                    F.concat(F.lit("no FX bounds for currency "), F.col("currency")))
    clamped = F.least(F.greatest(F.col("quote").cast(_QUOTE), F.col("low")), F.col("high"))
    rates = joined.select(
        "rate_date", "currency",
        F.when(F.col("inverted"), reciprocal_half_up(clamped, 12))
        .otherwise(clamped.cast(RATE)).cast(RATE).alias("rate_to_usd"))
    usd = (quotes.select("rate_date").distinct()
           .select("rate_date", F.lit(USD).alias("currency"),
                   F.lit(1).cast(RATE).alias("rate_to_usd")))
    return rates.unionByName(usd)


def clamped_quotes_report(quotes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per quoted currency: quotes, how many lie strictly below ``low`` or
    above ``high`` (null when the currency has no bounds), and the raw
    extremes."""
    joined = quotes.join(bounds.select("currency", "low", "high"),
                         "currency", "left")
    has_bounds = F.max(F.col("low").isNotNull().cast("int")) == 1
    return joined.groupBy("currency").agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.when(has_bounds, F.sum((F.col("quote") < F.col("low")).cast("long")))
        .alias("below_low"),
        F.when(has_bounds, F.sum((F.col("quote") > F.col("high")).cast("long")))
        .alias("above_high"),
        F.min("quote").alias("min_quote"), F.max("quote").alias("max_quote"))


def first_delivery(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the earliest-received copy (redeliveries
    later are ignored; among tied copies the choice is deterministic)."""
    w = Window.partitionBy("event_id").orderBy(
        "received_at", "event_ts", "event_type", "entity_id", "amount_usd", "document_number")
    return (events.withColumn("_delivery", F.row_number().over(w))
            .where(F.col("_delivery") == 1).drop("_delivery"))


def entity_currencies(entities: DataFrame) -> DataFrame:
    """(entity_id, currency) with id stripped and currency stripped and
    upper-cased."""
    return entities.select(ustrip("entity_id").alias("entity_id"),
                           strip_upper("currency").alias("currency"))


def attach_fx_rate(events: DataFrame, entities: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the entity's functional ``currency`` and its ``rate_to_usd`` for
    the calendar day of ``event_ts`` (USD is always 1). There is no fallback
    to another day: a missing entity or rate fails the job."""
    ev = events.withColumn("entity_id", ustrip("entity_id"))
    with_ccy = ev.join(entity_currencies(entities), "entity_id", "left")
    with_ccy = _guard(with_ccy, F.col("currency").isNull(),
                      F.concat(F.lit("unknown entity "), F.col("entity_id"),
                               F.lit(" on event "), F.col("event_id").cast("string")))
    r = rates.select(F.col("rate_date").alias("_rate_date"),
                     F.col("currency").alias("_rate_ccy"), "rate_to_usd")
    day = F.to_date("event_ts")
    joined = with_ccy.join(r, (F.col("_rate_ccy") == F.col("currency"))
                           & (F.col("_rate_date") == day), "left")
    joined = joined.withColumn(
        "rate_to_usd",
        F.when(F.col("currency") == USD, F.lit(1).cast(RATE))
        .otherwise(F.col("rate_to_usd")).cast(RATE)).drop("_rate_date", "_rate_ccy")
    return _guard(joined, F.col("rate_to_usd").isNull(),
                  F.concat(F.lit("no "), F.col("currency"), F.lit(" rate on "),
                           day.cast("string"), F.lit(" for event "),
                           F.col("event_id").cast("string")))


def convert_currency(events: DataFrame) -> DataFrame:
    """``amount_local = round(amount_usd / rate, 2)`` and ``booked_usd =
    round(amount_local * rate, 2)``, both exact and half up; ``usd_changed``
    flags events whose booked USD differs from the input by the rounding."""
    local = divide_money(F.col("amount_usd").cast(MONEY), F.col("rate_to_usd"))
    return (events.withColumn("amount_local", local)
            .withColumn("booked_usd", multiply_money(F.col("amount_local"), F.col("rate_to_usd")))
            .withColumn("usd_changed", F.col("booked_usd") != F.col("amount_usd")))


# Events per range partition when numbering, so one task sorts a bounded
# number of rows however many events there are.
EVENTS_PER_PARTITION = 2_000_000


def number_entries(events: DataFrame, order: tuple[str, ...] = ("event_ts", "event_id"),
                   partitions: int | None = None, start: int = 0) -> DataFrame:
    """Number events from ``start`` + 1 by ``order`` across the whole input (gap-free,
    not restarting each year) and add ``entry_id = GL-<year>-<8+ digits>``.

    ``events`` must hold one row per event. The rows are range-partitioned
    on the order (sampled boundaries, so even a single busy day is split
    over many tasks) and sorted within each partition; a row's position
    in its partition plus the number of rows in all earlier partitions is
    its number. Only one count per partition reaches the small offsets table.

    The positioned rows are checkpointed (to the shared checkpoint folder)
    before being counted and numbered: the range boundaries come from a
    sample whose result may depend on the order rows arrive in, so both uses
    must read one materialized copy. This also cuts the lineage, so a lost
    executor does not recompute positions differently.

    Without ``partitions``, the events are counted first and split into at
    least ``spark.sql.shuffle.partitions`` ranges of at most
    ``EVENTS_PER_PARTITION`` events.
    """
    spark = events.sparkSession
    checkpoint_dir(spark)
    if partitions is None:
        needed = -(-events.count() // EVENTS_PER_PARTITION)
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), needed, 1)
    n = partitions
    ranged = (events.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pos", F.monotonically_increasing_id()))
    # monotonically_increasing_id = partition index << 33 | row index in partition
    tagged = ranged.withColumns({
        "_part": F.shiftright("_pos", 33),
        "_row": F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1)),
    }).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    # the offsets hold one row per range partition, so their size is bounded
    numbered = tagged.join(F.broadcast(offsets), "_part")
    number = (F.col("_offset") + F.col("_row") + 1 + start).cast("long")
    return (numbered.withColumn("entry_number", number)
            .withColumn("entry_id", F.format_string("GL-%d-%08d", F.year("event_ts"),
                                                    F.col("entry_number")))
            .drop("_pos", "_part", "_row", "_offset"))


def template_lines(templates: DataFrame) -> DataFrame:
    """The posting lines of each template: line 1 DEBIT and line 2 CREDIT,
    one row per (event_type, line_number) even if the table repeats rows."""
    t = templates.select(
        "event_type", "description_prefix", "line_number",
        strip_upper("entry_type").alias("entry_type"),
        ustrip("account_code").alias("account_code"),
        ustrip("cost_center_id").alias("cost_center_id"))
    valid = (((F.col("line_number") == 1) & (F.col("entry_type") == DEBIT))
             | ((F.col("line_number") == 2) & (F.col("entry_type") == CREDIT)))
    return t.where(valid).dropDuplicates(["event_type", "line_number"])


def _complete_templates(templates: DataFrame) -> DataFrame:
    """Event types whose template has both its debit and its credit line."""
    return (template_lines(templates).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("_lines"),
                 F.first("description_prefix").alias("description_prefix"))
            .where(F.col("_lines") == 2).drop("_lines"))


def describe_entries(events: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the Bronze strings: ``entry_date`` (yyyy-MM-dd), ``timestamp``
    (yyyy-MM-dd HH:mm:ss), ``document_reference`` DOC-<yyMM>-<6 digits> and
    ``description`` '<prefix> ref: <document>' (null without a document
    number). An event type without a template fails the job."""
    prefixes = (templates.select("event_type", "description_prefix")
                .dropDuplicates(["event_type"]))
    joined = events.join(prefixes, "event_type", "left")
    joined = _guard(joined, F.col("description_prefix").isNull(),
                    F.concat(F.lit("no posting template for event type "),
                             F.col("event_type")))
    doc = F.when(F.col("document_number").isNotNull(), F.concat(
        F.lit("DOC-"), F.date_format("event_ts", "yyMM"), F.lit("-"),
        F.format_string("%06d", F.col("document_number"))))
    return (joined.withColumn("entry_date", F.date_format("event_ts", "yyyy-MM-dd"))
            .withColumn("timestamp", F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss"))
            .withColumn("document_reference", doc)
            .withColumn("description", F.concat(F.col("description_prefix"),
                                                F.lit(" ref: "), F.col("document_reference")))
            .drop("description_prefix"))


def post_double_entry(events: DataFrame, templates: DataFrame) -> DataFrame:
    """Expand each event into line 1 (DEBIT) and line 2 (CREDIT) with the
    accounts and cost centres of its template and equal amounts
    (``amount_local`` and the booked USD). An event type lacking either
    template line fails the job. Law: per event, debits equal credits."""
    complete = _complete_templates(templates).select(
        "event_type", F.lit(True).alias("_has_template"))
    checked = events.join(complete, "event_type", "left")
    checked = _guard(checked, F.col("_has_template").isNull(),
                     F.concat(F.lit("posting template incomplete for event type "),
                              F.col("event_type"))).drop("_has_template")
    lines = template_lines(templates).select(
        "event_type", F.col("line_number"), F.col("entry_type"),
        F.col("account_code"), F.col("cost_center_id").alias("_line_cost_center"))
    posted = checked.join(lines, "event_type")
    if "cost_center_id" in posted.columns:
        posted = posted.drop("cost_center_id")
    return posted.withColumnRenamed("_line_cost_center", "cost_center_id")


def chart_attributes(accounts: DataFrame) -> DataFrame:
    """(account_code, account_name, financial_statement, financial_class)
    from the raw chart, stripped, statement and class upper-cased."""
    return accounts.select(
        ustrip("account_code").alias("account_code"),
        ustrip("account_name").alias("account_name"),
        strip_upper("statement").alias("financial_statement"),
        strip_upper("financial_class").alias("financial_class"))


def attach_account_attributes(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Copy account name, statement and class onto each line; an account
    missing from the chart fails the job (no line is dropped)."""
    chart = chart_attributes(accounts).withColumn("_known", F.lit(True))
    joined = lines.join(chart, "account_code", "left")
    return _guard(joined, F.col("_known").isNull(),
                  F.concat(F.lit("unknown account "), F.coalesce(F.col("account_code"),
                                                                 F.lit("<null>")))
                  ).drop("_known")


def posting_precheck(events: DataFrame, entities: DataFrame, templates: DataFrame,
                     rates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Events that posting would reject, one row per (event_id, reason):
    ``unknown_entity``, ``missing_rate`` (non-USD currency without a rate
    that day), ``unknown_template`` (no DEBIT line 1 or CREDIT line 2) and
    ``unknown_account`` (a template account absent from the chart). Every
    lookup is a broadcast join of a small table, so the events stream
    through once."""
    ev = events.select("event_id", "event_type", ustrip("entity_id").alias("entity_id"),
                       F.to_date("event_ts").alias("_day"))
    ev = ev.join(entity_currencies(entities), "entity_id", "left")
    r = rates.select(F.col("rate_date").alias("_day"), F.col("currency"),
                     F.lit(True).alias("_has_rate"))
    ev = ev.join(r, ["_day", "currency"], "left")
    complete = _complete_templates(templates).select("event_type",
                                                     F.lit(True).alias("_has_template"))
    ev = ev.join(complete, "event_type", "left")
    chart = chart_attributes(accounts).select("account_code")
    missing_accounts = (template_lines(templates).join(chart, "account_code",
                                                       "left_anti")
                        .select("event_type").distinct()
                        .withColumn("_bad_account", F.lit(True)))
    ev = ev.join(missing_accounts, "event_type", "left")
    reasons = F.array(
        F.when(F.col("currency").isNull(), F.lit("unknown_entity")),
        F.when(F.col("currency").isNotNull() & (F.col("currency") != USD)
               & F.col("_has_rate").isNull(), F.lit("missing_rate")),
        F.when(F.col("_has_template").isNull(), F.lit("unknown_template")),
        F.when(F.col("_bad_account").isNotNull(), F.lit("unknown_account")),
    )
    return (ev.select("event_id", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


def posting_rounding_summary(converted: DataFrame) -> DataFrame:
    """Per currency: events, input USD, booked USD, their difference and how
    many events changed, from converted first deliveries."""
    return (converted.groupBy("currency")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.sum("amount_usd").cast("decimal(38,2)").alias("input_usd"),
                 F.sum("booked_usd").cast("decimal(38,2)").alias("booked_usd"),
                 F.sum(F.col("usd_changed").cast("long")).alias("changed_count"))
            .select("currency", "event_count", "input_usd", "booked_usd",
                    (F.col("booked_usd") - F.col("input_usd")).cast("decimal(38,2)")
                    .alias("difference"), "changed_count"))


# The same results stated in DuckDB SQL over the landing tables (test expectations).

def _recip_sql(clamped: str) -> str:
    # the unscaled value of an 18-place decimal, read from its text
    units = f"replace(cast(cast(({clamped}) AS decimal(38,18)) AS varchar), '.', '')::hugeint"
    return (f"((2 * 1000000000000000000000000000000::hugeint + {units}) // (2 * {units}))"
            f"::decimal(38,0) / 1000000000000::decimal(38,0)")


NORMALIZE_FX_RATES_SQL = f"""
SELECT rate_date, currency,
       (CASE WHEN inverted THEN ({_recip_sql('c')})::decimal(18,12)
             ELSE c::decimal(18,12) END) AS rate_to_usd
FROM (SELECT q.rate_date, q.currency, b.inverted,
             least(greatest(cast(cast(q.quote AS varchar) AS decimal(38,18)),
                            cast(cast(b.low AS varchar) AS decimal(38,18))),
                   cast(cast(b.high AS varchar) AS decimal(38,18))) AS c
      FROM fx_quotes q JOIN fx_bounds b ON q.currency = b.currency)
UNION ALL
SELECT DISTINCT rate_date, 'USD', 1::decimal(18,12) FROM fx_quotes
"""

_FIRST_DELIVERY_SQL = """
SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_ts,
                                 event_type, entity_id, amount_usd, document_number) AS rn_
    FROM business_events) WHERE rn_ = 1
"""

def _rated_sql(source: str) -> str:
    return f"""
SELECT ev.*, e.functional_currency AS currency,
       CASE WHEN e.functional_currency = 'USD' THEN 1::decimal(18,12) ELSE r.rate_to_usd END
           AS rate_to_usd
FROM ({source}) ev
JOIN ({_duck.ENTITIES}) e ON {_duck.strip('ev.entity_id')} = e.entity_id
LEFT JOIN ({NORMALIZE_FX_RATES_SQL}) r
       ON r.currency = e.functional_currency AND r.rate_date = cast(ev.event_ts AS date)
"""


ATTACH_FX_RATE_SQL = f"""
SELECT event_id, event_ts, {_duck.strip('entity_id')} AS entity_id, currency, rate_to_usd
FROM ({_rated_sql('SELECT * FROM business_events')})
"""


def _local_cents_sql(usd: str, rate: str) -> str:
    u = f"cast(({usd}) * 100 AS hugeint) * 1000000000000"
    r = f"cast(({rate}) * 1000000000000 AS hugeint)"
    return f"((2 * {u} + {r}) // (2 * {r}))"


def _converted_sql(source: str) -> str:
    return f"""
SELECT *, (amount_local::decimal(38,2) * rate_to_usd::decimal(38,12))::decimal(18,2) AS booked_usd,
       (amount_local::decimal(38,2) * rate_to_usd::decimal(38,12))::decimal(18,2) <> amount_usd
           AS usd_changed
FROM (SELECT *, ({_local_cents_sql('amount_usd', 'rate_to_usd')}::decimal(38,0) / 100)
                ::decimal(18,2) AS amount_local
      FROM ({_rated_sql(source)}))
"""


CONVERT_CURRENCY_SQL = f"""
SELECT event_id, amount_usd, rate_to_usd, amount_local, booked_usd, usd_changed
FROM ({_converted_sql('SELECT * FROM business_events')})
"""

NUMBER_ENTRIES_SQL = f"""
SELECT event_id, n AS entry_number, printf('GL-%d-%08d', year(event_ts), n) AS entry_id
FROM (SELECT event_id, event_ts, row_number() OVER (ORDER BY event_ts, event_id) AS n
      FROM ({_FIRST_DELIVERY_SQL}))
"""

DESCRIBE_ENTRIES_SQL = """
SELECT event_id, strftime(event_ts, '%Y-%m-%d') AS entry_date,
       strftime(event_ts, '%Y-%m-%d %H:%M:%S') AS "timestamp", doc AS document_reference,
       t.description_prefix || ' ref: ' || doc AS description
FROM (SELECT *, CASE WHEN document_number IS NOT NULL
                     THEN 'DOC-' || strftime(event_ts, '%y%m') || '-' || printf('%06d', document_number)
                END AS doc
      FROM business_events) ev
JOIN (SELECT DISTINCT event_type, description_prefix FROM posting_templates) t USING (event_type)
"""

POSTING_ROUNDING_SUMMARY_SQL = f"""
SELECT currency, count(*) AS event_count, sum(amount_usd)::decimal(38,2) AS input_usd,
       sum(booked_usd)::decimal(38,2) AS booked_usd,
       (sum(booked_usd) - sum(amount_usd))::decimal(38,2) AS difference,
       count(*) FILTER (WHERE usd_changed) AS changed_count
FROM ({_converted_sql(_FIRST_DELIVERY_SQL)})
GROUP BY currency
"""

_TEMPLATE_LINES_SQL = f"""
SELECT DISTINCT ON (event_type, line_number) event_type, line_number,
       upper({_duck.strip('entry_type')}) AS entry_type,
       {_duck.strip('account_code')} AS account_code,
       {_duck.strip('cost_center_id')} AS cost_center_id
FROM posting_templates
WHERE (line_number = 1 AND upper({_duck.strip('entry_type')}) = 'DEBIT')
   OR (line_number = 2 AND upper({_duck.strip('entry_type')}) = 'CREDIT')
"""

POST_DOUBLE_ENTRY_SQL = f"""
SELECT c.event_id, t.line_number, t.entry_type, t.account_code, t.cost_center_id,
       c.amount_local, c.booked_usd AS amount_usd
FROM ({_converted_sql(_FIRST_DELIVERY_SQL)}) c JOIN ({_TEMPLATE_LINES_SQL}) t USING (event_type)
"""

ATTACH_ACCOUNT_ATTRIBUTES_SQL = f"""
SELECT f.event_id, t.line_number, t.account_code, a.account_name, a.financial_statement,
       a.financial_class
FROM ({_FIRST_DELIVERY_SQL}) f JOIN ({_TEMPLATE_LINES_SQL}) t USING (event_type)
JOIN ({_duck.ACCOUNTS}) a ON a.account_code = t.account_code
"""

EVENTS_TO_BRONZE_POSTING_SQL = f"""
WITH c AS ({_converted_sql(_FIRST_DELIVERY_SQL)}),
     n AS (SELECT *, row_number() OVER (ORDER BY event_ts, event_id) AS n FROM c)
SELECT printf('GL-%d-%08d', year(n.event_ts), n.n) AS entry_id, t.line_number,
       strftime(n.event_ts, '%Y-%m-%d') AS entry_date,
       strftime(n.event_ts, '%Y-%m-%d %H:%M:%S') AS "timestamp",
       {_duck.strip('n.entity_id')} AS entity_id, t.cost_center_id, t.account_code,
       a.account_name, a.financial_statement, a.financial_class, t.entry_type,
       n.currency AS currency_code, n.amount_local, n.rate_to_usd AS exchange_rate_to_usd,
       n.booked_usd AS amount_usd, d.document_reference, d.description
FROM n JOIN ({_TEMPLATE_LINES_SQL}) t USING (event_type)
JOIN ({_duck.ACCOUNTS}) a ON a.account_code = t.account_code
JOIN ({DESCRIBE_ENTRIES_SQL.replace('FROM business_events', 'FROM (' + _FIRST_DELIVERY_SQL + ')')}) d
  USING (event_id)
"""

CLAMPED_QUOTES_REPORT_SQL = """
SELECT q.currency, count(*) AS quote_count,
       CASE WHEN max(b.low) IS NOT NULL THEN count(*) FILTER (WHERE q.quote < b.low) END AS below_low,
       CASE WHEN max(b.low) IS NOT NULL THEN count(*) FILTER (WHERE q.quote > b.high) END AS above_high,
       min(q.quote) AS min_quote, max(q.quote) AS max_quote
FROM fx_quotes q LEFT JOIN fx_bounds b USING (currency)
GROUP BY q.currency
"""

_KNOWN_ACCOUNTS = f"SELECT account_code FROM ({_duck.ACCOUNTS})"

POSTING_PRECHECK_SQL = f"""
WITH ev AS (SELECT b.event_id, b.event_type, cast(b.event_ts AS date) AS day,
                   e.functional_currency AS currency
            FROM business_events b
            LEFT JOIN ({_duck.ENTITIES}) e ON e.entity_id = {_duck.strip('b.entity_id')}),
     tpl AS ({_TEMPLATE_LINES_SQL}),
     complete AS (SELECT event_type FROM tpl GROUP BY 1 HAVING count(*) = 2),
     bad_account AS (SELECT DISTINCT event_type FROM tpl
                     WHERE account_code NOT IN (SELECT account_code FROM ({_KNOWN_ACCOUNTS})
                                                WHERE account_code IS NOT NULL)),
     rates AS ({NORMALIZE_FX_RATES_SQL})
SELECT DISTINCT event_id, 'unknown_entity' AS reason FROM ev WHERE currency IS NULL
UNION
SELECT DISTINCT event_id, 'missing_rate' FROM ev
WHERE currency IS NOT NULL AND currency <> 'USD'
  AND NOT EXISTS (SELECT 1 FROM rates r WHERE r.currency = ev.currency AND r.rate_date = ev.day)
UNION
SELECT DISTINCT event_id, 'unknown_template' FROM ev
WHERE event_type NOT IN (SELECT event_type FROM complete)
UNION
SELECT DISTINCT event_id, 'unknown_account' FROM ev
WHERE event_type IN (SELECT event_type FROM bad_account)
"""

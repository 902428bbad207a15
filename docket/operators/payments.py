"""Payment totals of the daily report.

Payments are matched to sent payment documents with a left semi join, so a
payment counts once however many documents carry its file name, and only the
file-name column of the outbox crosses the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.functions.dates import REPORT_DAY, day_start, ntz

PAYMENT_TYPE = "PAYMENT"
TOTAL_LABEL = "Payment file total"
NO_PAYMENTS_MESSAGE = "No response from database"


def sent_payments(payments: DataFrame, content: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Payments created since yesterday whose file is a sent PAYMENT document
    queued since yesterday. No upper bound on either date."""
    start = ntz(day_start(as_of, 1))
    sent_files = (content
                  .where((F.col("file_type") == PAYMENT_TYPE)
                         & F.col("date_sent").isNotNull()
                         & (F.col("date_on_q_for_send") >= start))
                  .select("document_id"))
    return (payments
            .where((F.col("creation_date") >= start) & F.col("expense_file_name").isNotNull())
            .join(sent_files, F.col("expense_file_name") == F.col("document_id"), "left_semi")
            .select("payment_id", "creation_date", "expense_total", "expense_file_name"))


def payment_totals(sent: DataFrame) -> DataFrame:
    """Exact decimal total per creation time; all-null groups give 0.00."""
    return (sent
            .groupBy("creation_date")
            .agg(F.sum("expense_total").alias("amount"))
            .select("creation_date",
                    F.date_format("creation_date", REPORT_DAY).alias("date"),
                    F.coalesce(F.col("amount"), F.lit(0).cast("decimal(28,2)"))
                    .cast("decimal(28,2)").alias("amount")))


def payment_grand_total(totals: DataFrame) -> DataFrame:
    """One Expenses row: the sum of all totals dated by the latest payment.

    With no totals both cells read ERROR and the section status is FAILED.
    Columns: type, date, amount, status, message.
    """
    summary = totals.agg(F.count(F.lit(1)).alias("n"),
                         F.max("creation_date").alias("latest"),
                         F.sum("amount").alias("total"))
    empty = F.col("n") == 0
    return summary.select(
        F.lit(TOTAL_LABEL).alias("type"),
        F.when(empty, F.lit("ERROR")).otherwise(F.date_format("latest", REPORT_DAY)).alias("date"),
        F.when(empty, F.lit("ERROR"))
        .otherwise(F.col("total").cast("decimal(38,2)").cast("string")).alias("amount"),
        F.when(empty, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
        F.when(empty, F.lit(NO_PAYMENTS_MESSAGE)).alias("message"))



def payment_reconciliation(payment_data: DataFrame, content_store: DataFrame) -> DataFrame:
    """How many payments, and how much money, stand where on the way to the bank, per court.

    A payment is UNPACKED without a file name, else NO_DOCUMENT, SENT, FAILED or WAITING by the
    PAYMENT documents of that name; one sent document settles it. Payments are summed per file
    before the join, so a file of many payments is one row there.
    """
    documents = (content_store.where(F.col("file_type") == "PAYMENT").groupBy(F.col("document_id").alias("expense_file_name"))
                 .agg(F.bool_or(F.col("date_sent").isNotNull()).alias("sent"), F.bool_or("failed_file_transfer").alias("failed")))
    files = payment_data.groupBy("loc_code", "expense_file_name").agg(F.count(F.lit(1)).alias("n"), F.sum("expense_total").alias("total"))
    state = (F.when(F.col("expense_file_name").isNull(), "UNPACKED").when(F.col("sent").isNull(), "NO_DOCUMENT")
             .when(F.col("sent"), "SENT").when(F.col("failed"), "FAILED").otherwise("WAITING"))
    return files.join(documents, "expense_file_name", "left").groupBy("loc_code", state.alias("state")).agg(
        F.sum("n").alias("payments"), F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("amount"))


# Expected-result SQL (DuckDB) of the payments matched to sent payment files.
SENT_PAYMENTS_SQL = """
SELECT payment_id, creation_date, expense_total, expense_file_name FROM payment_data
WHERE creation_date >= CAST(DATE '$as_of' - INTERVAL 1 DAY AS TIMESTAMP)
  AND expense_file_name IN (
    SELECT document_id FROM content_store
    WHERE file_type = 'PAYMENT' AND date_sent IS NOT NULL
      AND date_on_q_for_send >= CAST(DATE '$as_of' - INTERVAL 1 DAY AS TIMESTAMP))
"""

# Expected-result SQL (DuckDB) of the totals per payment creation time.
PAYMENT_TOTALS_SQL = f"""
SELECT creation_date, strftime(creation_date, '%d/%m/%Y') AS date,
       CAST(coalesce(sum(expense_total), 0) AS DECIMAL(28,2)) AS amount
FROM ({SENT_PAYMENTS_SQL}) s GROUP BY creation_date
"""

# Expected-result SQL (DuckDB) of the single Expenses row.
PAYMENT_GRAND_TOTAL_SQL = f"""
SELECT 'Payment file total' AS type,
       CASE WHEN count(*) = 0 THEN 'ERROR' ELSE strftime(max(creation_date), '%d/%m/%Y') END AS date,
       CASE WHEN count(*) = 0 THEN 'ERROR' ELSE CAST(CAST(sum(amount) AS DECIMAL(38,2)) AS VARCHAR) END AS amount
FROM ({PAYMENT_TOTALS_SQL}) t
"""

# Expected-result SQL (DuckDB) of the reconciliation.
PAYMENT_RECONCILIATION_SQL = """
WITH d AS (SELECT document_id, date_sent, failed_file_transfer FROM content_store WHERE file_type = 'PAYMENT'),
p AS (
    SELECT loc_code, expense_total,
        CASE WHEN expense_file_name IS NULL THEN 'UNPACKED'
             WHEN expense_file_name NOT IN (SELECT document_id FROM d) THEN 'NO_DOCUMENT'
             WHEN expense_file_name IN (SELECT document_id FROM d WHERE date_sent IS NOT NULL) THEN 'SENT'
             WHEN expense_file_name IN (SELECT document_id FROM d WHERE failed_file_transfer) THEN 'FAILED'
             ELSE 'WAITING' END AS state
    FROM payment_data)
SELECT loc_code, state, count(*) AS payments, CAST(coalesce(sum(expense_total), 0) AS DECIMAL(28,2)) AS amount
FROM p GROUP BY ALL
"""

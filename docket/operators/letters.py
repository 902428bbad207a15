"""Letter counts of the daily report: automatic letters and the print backlog.

The print backlog aggregates the letters table first and only then joins the
small result to the form dimension, so the large table is shuffled once, as
partial aggregates, and never joined row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.functions import codes
from docket.functions.dates import as_date, day_start, ntz

AUTO_USER = "SYSTEM"
WITHDRAWAL_CODE = "RDIS"
CONFIRMATION_CODE = "RRES"


def auto_letter_counts(history: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Withdrawal and confirmation letters generated by the system yesterday.

    Always two rows, Withdrawal first, with zeros when nothing matches. Codes
    and users are compared exactly. The day is a half-open range on the raw
    timestamp, so the filter is pushed into the Parquet scan.
    """
    start, end = day_start(as_of, 1), day_start(as_of, 0)
    day_rows = history.where(
        (F.col("user_id") == AUTO_USER)
        & (F.col("date_created") >= ntz(start))
        & (F.col("date_created") < ntz(end)))
    totals = day_rows.agg(
        F.count_if(F.col("history_code") == WITHDRAWAL_CODE).alias("withdrawal"),
        F.count_if(F.col("history_code") == CONFIRMATION_CODE).alias("confirmation"))
    rows = F.array(
        F.struct(F.lit("Withdrawal").alias("type"), F.col("withdrawal").alias("count")),
        F.struct(F.lit("Confirmation").alias("type"), F.col("confirmation").alias("count")))
    return totals.select(F.inline(rows))


def lookback_start(as_of: dt.date | str) -> dt.datetime:
    """Midnight three days back on a Tuesday, one day back otherwise."""
    day = as_date(as_of)
    return day_start(day, 3 if day.isoweekday() == 2 else 1)


def daily_form_counts(bulk_print: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Letters queued per form code and creation day since the look-back start.

    There is no upper bound, so letters created after ``as_of`` count too.
    The count is of rows with a juror number; codes are grouped as stored.
    """
    return (bulk_print
            .where(F.col("creation_date") >= ntz(lookback_start(as_of)))
            .groupBy("form_type", F.to_date("creation_date").alias("creation_day"))
            .agg(F.count("juror_no").alias("count")))


def forms_with_counts(forms: DataFrame, counts: DataFrame) -> DataFrame:
    """Every form dimension row with its matching day counts, if any.

    Counts of codes outside the dimension drop out; a repeated dimension row
    repeats its matches.
    """
    return (forms.select("form_type", "dir_name")
            .join(counts, "form_type", "left")
            .select("form_type", "dir_name", "creation_day", "count"))


def form_label(code_col) -> F.Column:
    """The printed description of a form code, UNKNOWN for other codes."""
    pairs = []
    for code, label in codes.form_labels().items():
        pairs += [F.lit(code), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code_col), F.lit(codes.UNKNOWN_FORM))


def letters_to_print(forms: DataFrame, bulk_print: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Print backlog per form: one row per distinct (form, directory) pair.

    Counts are summed over all matching dimension rows, so a repeated
    dimension row doubles its count; a form without letters shows 0. Rows are
    sorted by form code.
    """
    joined = forms_with_counts(forms, daily_form_counts(bulk_print, as_of))
    return (joined
            .groupBy("form_type", "dir_name")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"))
            .select(F.col("form_type").alias("type"),
                    form_label(F.col("form_type")).alias("description"),
                    "count")
            .orderBy("type"))


_LOOKBACK_SQL = """(CASE WHEN dayofweek(DATE '$as_of') = 2
            THEN CAST(DATE '$as_of' - INTERVAL 3 DAY AS TIMESTAMP)
            ELSE CAST(DATE '$as_of' - INTERVAL 1 DAY AS TIMESTAMP) END)"""

# Expected-result SQL (DuckDB) of the automatic letter counts.
AUTO_LETTER_COUNTS_SQL = """
SELECT t.type, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (VALUES ('Withdrawal', 'RDIS', 1), ('Confirmation', 'RRES', 2)) AS t(type, code, ord)
LEFT JOIN (
    SELECT history_code, count(*) AS n FROM juror_history
    WHERE user_id = 'SYSTEM' AND CAST(date_created AS DATE) = DATE '$as_of' - INTERVAL 1 DAY
    GROUP BY history_code) c ON c.history_code = t.code
ORDER BY t.ord
"""

# Expected-result SQL (DuckDB) of the daily counts per form.
DAILY_FORM_COUNTS_SQL = f"""
SELECT form_type, CAST(creation_date AS DATE) AS creation_day, CAST(count(juror_no) AS BIGINT) AS count
FROM bulk_print_data
WHERE creation_date >= {_LOOKBACK_SQL}
GROUP BY form_type, CAST(creation_date AS DATE)
"""

# Expected-result SQL (DuckDB) of the dimension joined to the daily counts.
FORMS_WITH_COUNTS_SQL = f"""
SELECT f.form_type, f.dir_name, c.creation_day, c.count
FROM t_form_attr f LEFT JOIN ({DAILY_FORM_COUNTS_SQL}) c ON f.form_type = c.form_type
"""

_LABEL_SQL = """CASE form_type
    WHEN '5221' THEN 'SUMMONS ENGLISH' WHEN '5221C' THEN 'SUMMONS BI-LINGUAL'
    WHEN '5224' THEN 'WITHDRAWAL ENGLISH' WHEN '5224C' THEN 'WITHDRAWAL WELSH'
    WHEN '5224A' THEN 'CONFIRMATION ENGLISH' WHEN '5224AC' THEN 'CONFIRMATION WELSH'
    WHEN '5225' THEN 'EXCUSAL ENGLISH' WHEN '5225C' THEN 'EXCUSAL WELSH'
    WHEN '5226' THEN 'NON-EXCUSAL ENGLISH' WHEN '5226C' THEN 'NON-EXCUSAL WELSH'
    WHEN '5226A' THEN 'NON-DEFER ENGLISH' WHEN '5226AC' THEN 'NON-DEFER WELSH'
    WHEN '5227' THEN 'REQUEST ENGLISH' WHEN '5227C' THEN 'REQUEST WELSH'
    WHEN '5228' THEN 'NON-RESPONDED ENGLISH' WHEN '5228C' THEN 'NON-RESPONDED WELSH'
    WHEN '5229' THEN 'POSTPONE ENGLISH' WHEN '5229C' THEN 'POSTPONE WELSH'
    WHEN '5229A' THEN 'DEFERRED ENGLISH' WHEN '5229AC' THEN 'DEFERRED WELSH'
    ELSE 'UNKNOWN' END"""

# Expected-result SQL (DuckDB) of the print backlog.
LETTERS_TO_PRINT_SQL = f"""
SELECT form_type AS type, {_LABEL_SQL} AS description,
       CAST(coalesce(sum(count), 0) AS BIGINT) AS count
FROM ({FORMS_WITH_COUNTS_SQL}) j
GROUP BY form_type, dir_name
ORDER BY type
"""

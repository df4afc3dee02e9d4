"""The lending library for SQL users: views and a table function, and the reminders built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import scan_table
from .lending import AS_OF, CURRENT_LOANS_SQL, NEAR_DUE_LOANS_SQL, current_loans, distinct_members, loan_history, membership_trend

NEAR_DUE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION near_due_loans(as_of DATE COMMENT 'processing date')
RETURNS TABLE (loan_id BIGINT, title STRING, due_date DATE)
COMMENT 'Open loans due within five days of a date, overdue ones included'
RETURN SELECT l.loan_id, c.title, l.due_date FROM library_loans l JOIN library_catalogue c ON c.item_id = l.item_id
       WHERE l.return_date IS NULL AND l.due_date <= date_add(near_due_loans.as_of, 5)"""

DUE_REMINDERS = """
WITH charged AS (
  SELECT loan_id, sum(amount_owed) AS amount
  FROM (SELECT DISTINCT loan_id, fine_id, amount_owed FROM loan_history WHERE fine_id IS NOT NULL) GROUP BY loan_id),
due AS (
  SELECT l.member_id, array_sort(collect_list(struct(d.due_date, d.loan_id, d.title))) AS loans, sum(c.amount) AS amount
  FROM near_due_loans(:as_of) d JOIN library_loans l ON l.loan_id = d.loan_id LEFT JOIN charged c ON c.loan_id = d.loan_id
  GROUP BY l.member_id)
SELECT m.member_id, m.first_name || ' ' || m.last_name AS full_name, m.email_address, due.loans.loan_id AS loan_ids,
       due.loans.title AS titles, due.loans.due_date AS due_dates, CAST(coalesce(due.amount, 0) AS DECIMAL(19, 4)) AS fines_on_file
FROM due JOIN library_members m ON m.member_id = due.member_id"""


def register_library(loans: DataFrame, members: DataFrame, catalogue: DataFrame, fines: DataFrame) -> None:
    """Offer the library in SQL for the rest of the session.

    Views: ``loan_history``, ``membership_trend``, and the tables ``library_loans`` (one row per
    loan), ``library_members`` and ``library_catalogue``.  Table function: ``near_due_loans(date)``.
    Registering again replaces them.
    """
    views = {"library_loans": loans, "library_members": distinct_members(members), "library_catalogue": catalogue,
             "loan_history": loan_history(loans, members, catalogue, fines), "membership_trend": membership_trend(members)}
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    loans.sparkSession.sql(NEAR_DUE_FUNCTION)


def due_reminders(spark: SparkSession, as_of=AS_OF) -> DataFrame:
    """One row per member with loans due soon or overdue, read through the registered names.

    Loans are listed by due date, then loan_id.  Loans of unknown members drop out.
    """
    return spark.sql(DUE_REMINDERS, args={"as_of": as_of})


def run_due_reminders(spark: SparkSession, root: str) -> DataFrame:
    members, catalogue, fines = (scan_table(spark, root, t) for t in ("members", "catalogue", "fines"))
    register_library(current_loans(scan_table(spark, root, "loans")), members, catalogue, fines)
    return due_reminders(spark)


DUE_REMINDERS_SQL = f"""
WITH near AS ({NEAR_DUE_LOANS_SQL}), owners AS (SELECT loan_id, member_id FROM ({CURRENT_LOANS_SQL}))
SELECT m.member_id, m.first_name || ' ' || m.last_name AS full_name, m.email_address,
       list(n.loan_id ORDER BY n.due_date, n.loan_id) AS loan_ids, list(n.title ORDER BY n.due_date, n.loan_id) AS titles,
       list(n.due_date ORDER BY n.due_date, n.loan_id) AS due_dates,
       CAST(coalesce(sum((SELECT sum(f.amount_owed) FROM fines f WHERE f.loan_id = n.loan_id)), 0) AS DECIMAL(19, 4)) AS fines_on_file
FROM near n JOIN owners o ON o.loan_id = n.loan_id JOIN (SELECT DISTINCT * FROM members) m ON m.member_id = o.member_id
GROUP BY m.member_id, m.first_name, m.last_name, m.email_address"""

import pytest

from tabulon.plans import lending, library_sql

from .oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reminders_and_the_names_they_read(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(library_sql.run_due_reminders(spark, root), root, library_sql.DUE_REMINDERS_SQL)
    assert_same(spark.sql("SELECT * FROM near_due_loans(DATE '2024-07-01')"), root, lending.NEAR_DUE_LOANS_SQL)
    assert_same(spark.sql("SELECT * FROM loan_history"), root, lending.LOAN_HISTORY_SQL)
    assert_same(spark.sql("SELECT * FROM membership_trend"), root, lending.MEMBERSHIP_TREND_SQL)

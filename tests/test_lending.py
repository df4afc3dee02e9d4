import pytest

from tabulon.plans import lending

from .oracle import assert_same

QUERIES = ["current_loans", "search_catalogue", "member_by_id", "near_due_loans", "loan_history",
           "item_loan_status", "overdue_members", "loans_on_date", "membership_trend",
           "required_and_width_violations", "format_violations", "unique_violations",
           "foreign_key_orphans", "domain_violations", "log_lost_items"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(lending, f"run_{name}")(spark, root)
    assert_same(df, root, getattr(lending, f"{name.upper()}_SQL"))

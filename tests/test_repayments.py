import datetime as dt
from decimal import Decimal

from tabulon.plans.repayments import settle_fines


def test_balances_and_refunds(spark):
    day = dt.date(2024, 1, 2)
    fines = spark.createDataFrame([(1, Decimal(10)), (2, Decimal(-3)), (3, None)], "fine_id long, amount_owed decimal(19,4)")
    paid = [(11, 1, 4), (13, 1, 3), (12, 1, 5), (14, 2, 2), (15, 3, 1), (16, 9, 6)]
    repayments = spark.createDataFrame([(r, f, day, Decimal(a)) for r, f, a in paid],
                                       "repayment_id long, fine_id long, date_repaid date, amount_repaid decimal(19,4)")
    rows = {r.repayment_id: (r.outstanding_bal, r.refund) for r in settle_fines(fines, repayments).collect()}
    assert rows == {11: (6, 0), 12: (1, 0), 13: (0, 2), 14: (0, 2), 15: (0, 1), 16: (0, 6)}
    assert settle_fines(fines, repayments.limit(0)).count() == 0

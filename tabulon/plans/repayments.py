"""Repayments of fines: balances after each payment, and what was paid too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"


def settle_fines(fines: DataFrame, repayments: DataFrame) -> DataFrame:
    """Post (repayment_id, fine_id, date_repaid, amount_repaid) rows against (fine_id, amount_owed).

    Adds outstanding_bal, the fine less its repayments so far but never below 0, and refund,
    the part of a repayment above the balance before it.  Repayments of one fine are posted in
    repayment_id order.  A negative or missing amount owed counts as 0, and so does that of an
    unknown fine: its repayments are refunded whole.
    """
    zero = F.lit(0).cast(MONEY)
    posted = Window.partitionBy("fine_id").orderBy("repayment_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owed = F.greatest(F.coalesce("amount_owed", zero), zero)
    left = F.col("owed") - F.col("paid")
    return (repayments.join(fines.select("fine_id", "amount_owed"), "fine_id", "left")
            .withColumn("owed", owed).withColumn("paid", F.sum("amount_repaid").over(posted))
            .select("repayment_id", "fine_id", "date_repaid", F.col("amount_repaid").cast(MONEY).alias("amount_repaid"),
                    F.greatest(left, zero).cast(MONEY).alias("outstanding_bal"),
                    F.greatest(F.least(-left, F.col("amount_repaid")), zero).cast(MONEY).alias("refund")))

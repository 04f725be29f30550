"""Loan reports on small made-up histories with repeated rows, gaps and missing dates."""

from __future__ import annotations

from rollfeat.plans import loans

NAN = float("nan")


def test_histories_do_not_multiply_each_other(spark):
    own = spark.createDataFrame([(1,), (2,)], "SK_ID_PREV long")
    payments = spark.createDataFrame(
        [(1, 10.0, 12.0, 5.0), (1, 10.0, 12.0, 5.0), (1, 10.0, None, NAN), (1, 365243.0, 400.0, 1.0), (1, 10.0, 365243.0, None), (9, 1.0, 2.0, 3.0)],
        "SK_ID_PREV long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_PAYMENT double")
    months = spark.createDataFrame([(1, -3, 7), (1, -3, 7), (1, -1, 0)], "SK_ID_PREV long, MONTHS_BALANCE int, SK_DPD int")
    rows = {r.SK_ID_PREV: tuple(r)[1:] for r in loans.loan_performance(own, payments, months).collect()}
    assert rows == {1: (5, 2, 11.0, 3, 7, -1), 2: (0, 0, None, 0, None, None)}


def test_episodes_break_at_good_and_missing_months(spark):
    months = spark.createDataFrame([(1, -9, 3), (1, -8, 5), (1, -8, 1), (1, -7, 0), (1, -6, 2), (1, -4, 2), (2, -1, 0)],
                                   "SK_ID_PREV long, MONTHS_BALANCE int, SK_DPD int")
    rows = sorted(tuple(r) for r in loans.delinquency_episodes(months).collect())
    assert rows == [(1, -9, -8, 2, 5, True), (1, -6, -6, 1, 2, True), (1, -4, -4, 1, 2, False)]


def test_instalments_settle_when_payments_add_up(spark):
    def pay(number, day, amount, due=10.0, due_day=-20.0):
        return (1, 1.0, number, due_day, due, day, amount)
    payments = spark.createDataFrame(
        [pay(1, -25.0, 4.0), pay(1, -25.0, 4.0), pay(1, -18.0, 6.0), pay(1, -10.0, 1.0), pay(2, None, 10.0), pay(2, -9.0, NAN),
         pay(3, -21.0, 9.9998), pay(4, -21.0, 10.0, due=NAN), pay(5, -21.0, 10.0, due_day=365243.0), pay(6, 365243.0, 10.0)],
        "SK_ID_PREV long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, AMT_INSTALMENT double, "
        "DAYS_ENTRY_PAYMENT double, AMT_PAYMENT double")
    rows = {r.NUM_INSTALMENT_NUMBER: (r.payments, r.paid, r.outstanding and round(r.outstanding, 6), r.settled_day, r.days_late)
            for r in loans.reconcile_instalments(payments).collect()}
    assert rows == {1: (3, 11.0, -1.0, -18.0, 2.0), 2: (0, 0.0, 10.0, None, None), 3: (1, 9.9998, 0.0002, -21.0, -1.0),
                    4: (1, 10.0, None, None, None), 5: (1, 10.0, 0.0, -21.0, None), 6: (0, 0.0, 10.0, None, None)}

"""A backtest against one worked out by hand. All returns are made up."""

from __future__ import annotations

import datetime

import pytest

from alphaframe.operators.backtest import rolling_backtest

SCHEMA = "date date, prediction int, forward_return double, rfr_21d double"


def test_capital_grows_by_the_picks_of_every_trade_date(spark):
    day = lambda n: datetime.date(2023, 5, n)
    rows = [(day(1), 1, 0.10, 0.01), (day(1), 0, -0.30, 0.01),
            (day(2), 1, 9.0, 0.01),  # not a trade date
            (day(5), 0, 0.50, 0.02), (day(5), 0, 0.10, 0.02),  # no picks: the rate is earned
            (day(8), 1, 9.0, 0.01),
            (day(9), 1, -1.0, 0.00), (day(9), 1, -1.0, 0.00)]  # all is lost
    found = rolling_backtest(spark.createDataFrame(rows, SCHEMA), hold_days=2).orderBy("date").collect()
    expected = [(day(1), 2, 1, 0.10, -0.10, 0.01, 1.10, 0.90, 1.01),
                (day(5), 2, 0, 0.02, 0.30, 0.02, 1.122, 1.17, 1.0302),
                (day(9), 2, 2, -1.0, -1.0, 0.0, 0.0, 0.0, 1.0302)]
    assert [tuple(r)[:3] for r in found] == [e[:3] for e in expected]
    for r, e in zip(found, expected):
        assert tuple(r)[3:] == pytest.approx(e[3:])
    assert rolling_backtest(spark.createDataFrame([], SCHEMA)).collect() == []

from decimal import Decimal

import pytest

from shiftgauge.plans.rollups import roll_up_team_days
from shiftgauge.tables import FACTS
from tests.support.builders import make_fact, make_df


def roll_up_single_team_day(spark, facts):
    (row,) = roll_up_team_days(make_df(spark, FACTS, facts)).collect()
    return row


def test_means_are_unweighted_and_skip_nulls(spark):
    row = roll_up_single_team_day(
        spark,
        [
            make_fact(1, csat_score=1, aht_seconds=200),
            make_fact(2, items=90, csat_score=5),
        ],
    )
    assert (row.total_items_handled, row.avg_csat, row.avg_aht, row.avg_fcr) == (
        100,
        3,
        200,
        None,
    )


@pytest.mark.parametrize(
    ("scores", "mean"),
    [
        ([1.00, 1.01], "1.01"),
        ([-1.00, -1.01], "-1.01"),
        ([1.01] * 5_000 + [1.00] * 5_001, "1.00"),
    ],
    ids=["half", "negative half", "just under a half"],
)
def test_means_are_rounded_once(spark, scores, mean):
    facts = [make_fact(agent, csat_score=score) for agent, score in enumerate(scores)]
    assert roll_up_single_team_day(spark, facts).avg_csat == Decimal(mean)


def test_max_values_do_not_overflow(spark):
    max_int = 2**31 - 1
    facts = [
        make_fact(agent, items=max_int, aht_seconds=max_int, csat_score=9.99)
        for agent in range(3)
    ]
    row = roll_up_single_team_day(spark, facts)
    assert (row.total_items_handled, row.avg_aht, row.avg_csat) == (
        3 * max_int,
        max_int,
        Decimal("9.99"),
    )

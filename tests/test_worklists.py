"""Tests that rebooking options match a brute-force search over all movement pairs."""

import random
from datetime import timedelta

from keelwatch.plans.worklists import rebooking_options
from keelwatch.schemas import MOVEMENTS
from tests.helpers import ETD, row_multiset, make_df


def test_finds_next_alternative_sailing_despite_ties_and_repeats_of_current_sailing(
    spark,
):
    choice = random.Random(4).choice
    now = ETD + timedelta(hours=2)
    movements = [
        {
            "movement_id": movement_id,
            "etd": ETD + timedelta(minutes=25 * choice(range(30))),
            "closed_at": choice([None] * 5 + [ETD]),
            "origin_id": choice([None, 1, 1, 1, 2]),
            "destination_id": 7,
            "vessel_id": choice([None, 1, 1, 1, 1, 1, 2]),
            "voyage_id": choice([None, 1, 1, 1, 1, 1, 2]),
        }
        for movement_id in range(200)
    ]

    def find_best_option(movement: dict) -> tuple:
        options = [
            (candidate["etd"], *sailing)
            for candidate in movements
            if None not in (sailing := (candidate["vessel_id"], candidate["voyage_id"]))
            and sailing != (movement["vessel_id"], movement["voyage_id"])
            and candidate["closed_at"] is None
            and candidate["origin_id"] == movement["origin_id"] is not None
            and candidate["etd"] > max(movement["etd"], now)
        ]
        return movement["movement_id"], *min(options, default=[None] * 3)

    movements_df = make_df(spark, MOVEMENTS, movements)
    result_df = rebooking_options(movements_df, movements_df, now)
    columns = "movement_id", "next_etd", "next_vessel_id", "next_voyage_id"
    assert row_multiset(result_df, *columns) == row_multiset(
        map(find_best_option, movements)
    )

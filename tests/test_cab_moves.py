"""Empty drives against all possible plans, and the balance of cabs on whole tables."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest

from statline.plans import cab_moves
from statline.plans.trips import clean_trips, fill_zones
from statline.sources.tables import read_table


@pytest.mark.parametrize("seed", range(30))
def test_no_plan_needs_less_driving(seed):
    rng = np.random.default_rng(seed)
    surplus, need = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 3, rng.integers(1, 4))
    km = rng.integers(1, 6, (len(surplus), len(need))).astype(float)  # whole numbers give many ties
    moves = cab_moves.least_driving(surplus, need, km)
    assert (moves >= 0).all() and (moves.sum(axis=1) <= surplus).all() and (moves.sum(axis=0) <= need).all()
    assert moves.sum() == min(surplus.sum(), need.sum())
    cabs, riders = np.repeat(np.arange(len(surplus)), surplus), np.repeat(np.arange(len(need)), need)
    each = km[np.ix_(cabs, riders)] if len(cabs) <= len(riders) else km[np.ix_(cabs, riders)].T
    least = min(each[np.arange(len(each)), list(p)].sum() for p in permutations(range(each.shape[1]), len(each)))
    assert (moves * km).sum() == pytest.approx(least)


def test_moves_cover_the_smaller_side(spark, sf001):
    zones = read_table(spark, sf001, "taxi_zones")
    balances = cab_moves.zone_balances(fill_zones(clean_trips(read_table(spark, sf001, "taxi_trips")), zones), zones).toPandas()
    moves = cab_moves.empty_cab_moves(spark, sf001).toPandas()
    assert (moves.n_cabs > 0).all() and not moves.duplicated(["hour_of_week", "from_zone", "to_zone"]).any()
    for hour, own in balances.groupby("hour_of_week"):
        possible = min(own.balance.clip(lower=0).sum(), -own.balance.clip(upper=0).sum())
        assert moves[moves.hour_of_week == hour].n_cabs.sum() == possible

"""One scoring run makes contracts, visit days and samples once for all that read them."""

import datetime as dt

from compare import rows_of_spark
from stayline.config import DEFAULT
from stayline.plans.layers import Layers
from stayline.plans.sample_jobs import build_samples, recent_branch_baselines


def _sorted(df):
    return sorted(rows_of_spark(df), key=str)


def test_averages_from_stored_samples_equal_those_made_for_recent_samples(spark, sf0001):
    lay = Layers(spark, sf0001)
    build_samples(spark, sf0001, lay=lay)
    assert "stable_samples" in vars(lay)
    assert _sorted(recent_branch_baselines(lay, DEFAULT.cutoff)) == _sorted(
        recent_branch_baselines(Layers(spark, sf0001), DEFAULT.cutoff))

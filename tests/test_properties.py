"""Properties: unpivot size, idempotent cleaning, non-negative deltas, stream equals batch for any split.

Readings here are made up for the tests.
"""

import datetime as dt
import os

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelfeed.functions.text import strip_quotes
from panelfeed.operators.readings import meter_deltas
from panelfeed.operators.reshape import ALL_YEARS, unpivot_periods, year_columns
from panelfeed.sources.tables import read_table
from tests.conftest import data_dir


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(ALL_YEARS), min_size=1, max_size=8, unique=True))
def test_unpivot_gives_rows_times_periods(spark, years):
    wide = read_table(spark, data_dir("odd"), "indicator_wide")
    long = unpivot_periods(wide, ["country_name", "country_code"], year_columns(years), "year", "value")
    assert long.count() == wide.count() * len(years)
    assert {r[0] for r in long.select("year").distinct().collect()} == {str(y) for y in years}


def test_strip_quotes_is_idempotent_and_complete(spark):
    dim = read_table(spark, data_dir("odd"), "area_meta")
    once = strip_quotes(dim)
    twice = strip_quotes(once)
    assert once.exceptAll(twice).count() == 0 and once.count() == dim.count()
    cond = None
    for c in once.columns:
        q = F.col(c).contains('"')
        cond = q if cond is None else cond | q
    assert once.where(cond).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deltas_are_never_negative(spark, scale):
    d = meter_deltas(read_table(spark, data_dir(scale), "grid_readings"))
    assert d.where(F.col("delta") < 0).count() == 0


def _in_order_readings(n_hours=30):
    t0 = dt.datetime(2024, 3, 1, 18, 0, tzinfo=dt.timezone.utc)
    rows = []
    for h in range(n_hours):
        for meter in (1, 2, 3):
            if (h + meter) % 11 == 0:
                continue
            poll = t0 + dt.timedelta(hours=h)
            reading = None if (h * meter) % 17 == 5 else float((poll.hour + 1) * meter * 2)
            rows.append({"meter_id": meter, "zone": "Z", "series": "Nuclear", "category": "No-Renovable",
                         "poll_time": poll, "reading": reading, "last_update": "x",
                         "received_at": poll + dt.timedelta(minutes=meter)})
    return pd.DataFrame(rows).sort_values("received_at").reset_index(drop=True)

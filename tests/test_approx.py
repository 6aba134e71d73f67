"""Approximate answers are within their stated error of the exact ones."""

import math

import duckdb
import pandas as pd

from panelfeed.plans import grid, grid_sql, indicators, panel
from tests.conftest import data_dir


def test_distinct_meters_within_ten_percent(spark):
    base = data_dir("sf0.01")
    got = grid.approx_distinct_meters(spark, base).toPandas()
    exact = duckdb.sql(f"""SET TimeZone='UTC'; SELECT zone, CAST(timezone('UTC', poll_time) AS DATE) AS day,
        count(DISTINCT meter_id) AS n FROM '{base}/grid_readings.parquet' GROUP BY 1, 2""").df()
    m = got.merge(exact.assign(day=pd.to_datetime(exact.day).dt.date), on=["zone", "day"], how="outer")
    assert m["meters"].notna().all() and m["n"].notna().all()
    assert ((m["meters"] - m["n"]).abs() <= 0.1 * m["n"]).all()


def _rank_ok(values, answer, q) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_delta_quantiles_rank_error(spark):
    base = data_dir("sf0.01")
    got = grid.approx_delta_quantiles(spark, base).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW grid_readings AS SELECT * FROM '{base}/grid_readings.parquet'")
    key = ("lower(regexp_replace(regexp_replace(nfc_normalize(series), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))")
    deltas = con.sql(grid_sql.PERIOD_DELTA_SQL.replace("SELECT meter_id, poll_time, reading, delta FROM d",
                                                        f"SELECT {key} AS series_key, delta FROM d "
                                                        "WHERE delta IS NOT NULL")).df()
    for row in got.itertuples():
        vals = deltas.loc[deltas.series_key == row.series_key, "delta"].tolist()
        assert len(vals) == row.n
        for q, ans in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(vals, ans, q)


def test_panel_median_rank_error(spark):
    base = data_dir("sf0.01")
    got = indicators.approx_panel_median(spark, base).collect()
    p = panel.indicator_panel_frame(spark, base).where("MortalityMale IS NOT NULL").toPandas()
    for row in got:
        same_region = p.Region.isna() if row.region is None else (p.Region == row.region)
        grp = p[same_region & (p.Year == row.year)]
        assert len(grp) == row.n
        assert _rank_ok(grp.MortalityMale.tolist(), row.median, 0.5)


def test_forecast_matches_pandas_seasonal_mean(spark):
    base = data_dir("sf0.001")
    hourly = grid.hourly_generation(spark, base).where("energy IS NOT NULL").toPandas()
    got = grid.generation_forecast(spark, base).toPandas()
    assert len(got) == hourly.groupby(["zone", "series_key"]).ngroups
    for row in got.itertuples():
        h = hourly[(hourly.zone == row.zone) & (hourly.series_key == row.series_key)]
        last = h.sort_values("poll_time").iloc[-1]
        target = last.poll_time + pd.Timedelta(hours=1)
        window = h[(h.poll_time >= target - pd.Timedelta(days=7)) & (h.poll_time.dt.hour == target.hour)]
        want = window.energy.mean() if len(window) else last.energy
        assert math.isclose(row.forecast, want, rel_tol=1e-9, abs_tol=1e-9)
        assert row.n_obs == len(window)

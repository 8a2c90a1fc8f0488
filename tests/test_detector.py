"""The delay detector: history windows, pinned recursion, fitted forecasts, flags."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import assert_same, duck, rows_of
from transitlake.operators import forecast as FC
from transitlake.operators import history as H
from transitlake.plans import detector as D

HISTORY_SQL = D.DELAY_HISTORY_SQL


def test_history_matches_sql_window(spark, mid_dir):
    assert_same(rows_of(D.delay_history_job(spark, mid_dir)), duck(mid_dir, HISTORY_SQL))


def test_history_chunks_do_not_change_result(spark):
    # Made-up observations: two routes, one much hotter, across chunk borders.
    rows = [("A" if i % 5 else "B", f"t{i}", i, 0, i, 0, (i * 37) % 101 - 50) for i in range(1200)]
    obs = spark.createDataFrame(rows, "route_id string, trip_id string, secs long, src_partition int, "
                                      "ingest_seq bigint, stop_pos int, arrival_delay int") \
        .withColumn("ingest_ts", F.timestamp_seconds("secs"))
    small = H.with_history(obs, chunk_rows=256, bucket_seconds=7).select("ingest_seq", "history", "ready")
    big = H.with_history(obs, chunk_rows=100000).select("ingest_seq", "history", "ready")
    assert sorted(rows_of(small)) == sorted(rows_of(big))
    got = {r[0]: r[1] for r in rows_of(small)}
    seq_a = [r for r in rows if r[0] == "A"]
    for k, r in enumerate(seq_a):
        assert list(got[r[4]]) == [x[6] for x in seq_a[max(0, k - 199):k + 1]]


def test_history_leaves_out_missing_values(spark):
    rows = [("A", i, 0, i, 0, None if i % 7 == 3 else i) for i in range(700)]
    obs = spark.createDataFrame(rows, "route_id string, secs long, src_partition int, ingest_seq bigint, stop_pos int, "
                                      "arrival_delay int").withColumn("ingest_ts", F.timestamp_seconds("secs"))
    got = {r.ingest_seq: r.history for r in H.with_history(obs).collect()}
    assert got == {k: [r[5] for r in rows[max(0, k - 199):k + 1] if r[5] is not None] for k in range(700)}


def _pinned_plain(y, phi, theta):
    w = np.diff(y)
    r = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    h, errs = 0.0, []
    for wt in w:
        e = wt - h
        errs.append(e)
        h = phi * wt + theta * e / r
        r = 1 + theta ** 2 - theta ** 2 / r
    return y[-1] + h, float(np.std([y[0], *errs]))


def test_pinned_scores_match_plain_recursion(spark, small_dir):
    hist = {(r[3], r[4], r[5]): r for r in duck(small_dir, HISTORY_SQL)}
    got = rows_of(D.pinned_delay_scores_job(spark, small_dir))
    assert len(got) == len(hist)
    for row in got:
        h = hist[(row[9], row[10], row[11])]
        if not h[8]:
            assert row[6] is None and row[7] is None and row[8] is False
            continue
        pred, sigma = _pinned_plain(np.array(h[7][:-1], float), 0.5, 0.2)
        assert math.isclose(row[6], pred, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(row[7], abs(h[6] - pred), rel_tol=1e-9, abs_tol=1e-6)
        assert row[8] == (sigma > 0 and abs(h[6] - pred) > 3 * sigma)


def _dense_optimum(y):
    """Forecast and sigma at the best point of a 300 x 300 grid (brute force)."""
    w = np.diff(y)[None, :]
    grid = np.linspace(-0.998, 0.998, 300)
    p, t = np.meshgrid(grid, grid, indexing="ij")
    obj = FC._objective(w, p.ravel()[None, :], t.ravel()[None, :])[0]
    k = obj.argmin()
    bp, bt = p.ravel()[k], t.ravel()[k]
    for span in (0.01, 0.0005):
        fine_p = np.clip(np.linspace(bp - span, bp + span, 81), -0.9999, 0.9999)
        fine_t = np.clip(np.linspace(bt - span, bt + span, 81), -0.9999, 0.9999)
        p2, t2 = np.meshgrid(fine_p, fine_t, indexing="ij")
        o2 = FC._objective(w, p2.ravel()[None, :], t2.ravel()[None, :])[0]
        j = o2.argmin()
        if o2[j] < obj[k]:
            bp, bt = p2.ravel()[j], t2.ravel()[j]
    pred, sigma = FC._predict(y[None, :], np.array([bp]), np.array([bt]))
    return None, pred[0], sigma[0]


def _close(a, b):
    return abs(a - b) <= max(1.0, 0.05 * abs(b))


def test_fit_reaches_dense_grid_optimum():
    rng = np.random.default_rng(7)
    series = [np.cumsum(rng.normal(0, 30, 120)), 30 * np.sin(np.arange(199) / 5) + rng.normal(0, 5, 199),
              np.arange(60, dtype=float) * 3.0, rng.integers(-100, 100, 80).astype(float)]
    series += [np.cumsum(rng.normal(0, 20, 199)) for _ in range(8)]
    series += [rng.normal(0, 40, 199).round() for _ in range(8)]
    for y in series:
        w = np.diff(y)[None, :]
        phi, theta = FC.fit_arma11(w)
        ours = FC._objective(w, phi[:, None], theta[:, None])[0, 0]
        best, pred, sigma = _dense_optimum(y)
        our_pred, our_sigma = FC._predict(y[None, :], phi, theta)
        assert _close(our_pred[0], pred) and _close(our_sigma[0], sigma)


def test_fit_of_noisy_waves_reaches_dense_grid_optimum():
    y = 30 * np.sin(np.arange(500) / 5) + np.random.default_rng(11).normal(0, 5, 500)
    pred, sigma = FC.forecast_series(y, np.array([150, 162, 164]), np.full(3, 200))
    for i, start in enumerate((150, 162, 164)):
        _, best_pred, best_sigma = _dense_optimum(y[start:start + 199])
        assert _close(pred[i], best_pred) and _close(sigma[i], best_sigma)


def test_one_pass_gives_the_likelihood_for_every_phi():
    rng = np.random.default_rng(3)
    w, start = rng.normal(0, 20, (40, 120)), rng.integers(0, 70, 40)
    w[np.arange(120) < start[:, None]] = 0.0
    theta = np.append(rng.uniform(-1, 1, 38), [-1, 1]) * FC.BOUND
    for begins in (None, start):
        angle, value = FC._best_phi(w.T, theta[None, :], begins)
        phis = np.concatenate([FC.BOUND * np.sin(angle.T), np.tile(np.linspace(-0.99, 0.99, 400), (40, 1))], axis=1)
        exact = FC._objective(w, phis, theta[:, None], start=begins)
        assert np.allclose(exact[:, 0], value[0]) and (exact[:, 0] <= exact.min(axis=1) + 0.01).all()


def test_overlapping_windows_share_their_sums():
    w = np.random.default_rng(5).normal(0, 20, 600)
    w[100] = 2e9  # windows after it must not feel it
    for length in (1, 2, 3, 64, 198):
        windows = np.lib.stride_tricks.sliding_window_view(w, length).T
        for theta in (-FC.BOUND, -0.4, 0.0, 0.7, FC.BOUND):
            for ours, passed in zip(FC._sliding(w, length, theta), FC._filtered(windows, np.array([[theta]]))):
                assert np.allclose(ours, passed[0], rtol=1e-9, atol=1e-6)


def test_fits_of_one_series_equal_fits_of_its_windows():
    y = np.cumsum(np.random.default_rng(6).normal(0, 20, 500)).round()
    y[150] = 1e9
    together = FC.forecast_series(y, np.arange(300), np.full(300, 200))
    for i in (0, 140, 151, 299):
        alone = FC.forecast_series(y[i:i + 200], np.array([0]), np.array([200]))
        assert _close(together[0][i], alone[0][0]) and _close(together[1][i], alone[1][0])
    mixed = FC.forecast_series(y, np.arange(300), np.where(np.arange(300) == 200, 200, 199))
    assert np.isclose(mixed[0][200], together[0][200]) and np.isclose(mixed[1][200], together[1][200])


def test_detector_cases():
    # 49 zeros then 500: constant training series, forecast 0, sigma 0.
    out = FC.forecast_fitted(pd.Series([np.array([0] * 49 + [500])]))
    assert out["predicted_delay"][0] == 0 and out["sigma"][0] == 0
    ramp = FC.forecast_fitted(pd.Series([np.arange(50)]))
    assert pd.notna(ramp["predicted_delay"][0]) and pd.notna(ramp["sigma"][0])


def test_sigma_flag_rule(spark):
    from transitlake.functions.labels import sigma_flag
    rows = [(100.0, 1.0), (2.0, 10.0), (3.0, 1.0), (5.0, 0.0), (5.0, float("nan")), (None, 1.0)]
    df = spark.createDataFrame(rows, "residual double, sigma double")
    assert [r[0] for r in df.select(sigma_flag("residual", "sigma")).collect()] == \
        [True, False, False, False, False, False]


def test_rolling_forecast_rows(spark, small_dir):
    hist = duck(small_dir, HISTORY_SQL)
    got = D.rolling_forecast_job(spark, small_dir).collect()
    assert len(got) == sum(1 for h in hist if h[8])
    assert all(r["predicted_delay"] is not None for r in got)


def test_fits_on_real_histories_reach_optimum(small_dir):
    histories = [np.array(h[7], float) for h in duck(small_dir, HISTORY_SQL) if h[8]]
    step = max(1, len(histories) // 24)
    sample = histories[::step][:24]
    fitted = FC.forecast_fitted(pd.Series(sample))
    for i, h in enumerate(sample):
        y = h[:-1]
        if np.all(np.diff(y) == 0):
            continue
        _, pred, sigma = _dense_optimum(y)
        assert _close(fitted["predicted_delay"][i], pred), (i, fitted["predicted_delay"][i], pred)
        assert _close(fitted["sigma"][i], sigma), (i, fitted["sigma"][i], sigma)


def test_flag_needs_more_than_three_sigma(spark):
    rows = [(131, 100.0, 10.0), (130, 100.0, 10.0), (69, 100.0, 10.0), (500, 100.0, 0.0), (500, 100.0, None), (5, None, 1.0)]
    df = spark.createDataFrame(rows, "arrival_delay int, predicted_delay double, sigma double")
    assert [(r.residual, r.is_anomaly) for r in D.with_sigma_flag(df).collect()] == [
        (31.0, True), (30.0, False), (31.0, True), (400.0, False), (400.0, False), (None, False)]


def test_scores_of_a_late_train(spark):
    import datetime as dt
    delays = [30 + (i * 7) % 5 for i in range(260)] + [900, 31]
    rows = [("t", "A", "20260305", "s", 1, d, dt.datetime(2026, 3, 5, 8) + dt.timedelta(seconds=i), 0, i, 0)
            for i, d in enumerate(delays)]
    obs = spark.createDataFrame(rows, "trip_id string, route_id string, start_date string, stop_id string, stop_sequence int, "
                                      "arrival_delay int, ingest_ts timestamp, src_partition int, ingest_seq bigint, stop_pos int")
    got = {r.ingest_seq: r for r in D.flagged(D.forecasts(obs, len(rows))).collect()}
    assert len(got) == len(rows) and all(got[i].predicted_delay is None and not got[i].is_anomaly for i in range(49))
    assert got[260].is_anomaly and got[260].residual > 800 and abs(got[260].predicted_delay - 32) < 5
    assert not any(got[i].is_anomaly for i in range(49, 260))

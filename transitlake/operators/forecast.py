"""One-step ARIMA(1,1,1) forecasts over delay histories, vectorised per Arrow batch.

For training values ``y[1..n]`` with first differences ``w[1..m]`` (m = n-1),
the exact Gaussian likelihood of an ARMA(1,1) without constant is computed
with the innovations recursion (Brockwell and Davis, *Time Series: Theory
and Methods*, sections 5.3 and 8.7)::

    r[1] = (1 + 2*phi*theta + theta^2) / (1 - phi^2)        h[1] = 0
    e[t] = w[t] - h[t]
    h[t+1] = phi*w[t] + theta*e[t]/r[t]                     r[t+1] = 1 + theta^2 - theta^2/r[t]

and the profile objective ``m*ln(S/m) + sum(ln r[t])`` with
``S = sum(e[t]^2 / r[t])`` is minimised over ``|phi| < 1, |theta| < 1``.
The forecast is ``y[n] + h[m+1]``; sigma is the population standard
deviation of ``(y[1], e[1], ..., e[m])``.

Each history is fitted on its own (no warm start from a neighbour, so the
result never depends on batch boundaries).  One pass over the series at a
theta gives a few sums from which the exact objective follows for every phi,
so only theta is searched by passes: on a grid, then around the grid's best
local minima.  The histories of a route overlap, so for the thetas of the grid
their sums are put together from shorter stretches that they share.  Every
step runs as NumPy array operations over all histories of a batch at once:
those of the common length as one matrix, all shorter ones as a second,
right-aligned matrix with per-row starts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

BOUND = 0.999
#: The grid of both coefficients is even in their arc sine, so it is finest near -1 and 1.
ANGLES = np.linspace(-np.pi / 2, np.pi / 2, 41)
#: Times the distance of grid points is halved around a minimum.
HALVINGS = 6
#: Windows share their sums from one window for so many values on; with fewer, each is read by itself.
OVERLAP = 4
#: Thetas tried around a minimum of the grid.
NARROWINGS = 4
STARTS = 3
START_GAP = 2.0


def innovations(w: np.ndarray, phi: np.ndarray, theta: np.ndarray, keep_errors: bool = False,
                dtype=np.float64, start: np.ndarray | None = None):
    """Run the recursion for each row of ``w`` (R, m) and candidate pairs (R, K).

    Returns ``S`` and ``sum(ln r)`` of shape (R, K), the next prediction
    ``h[m+1]`` (R, K) and, if asked, the errors ``e`` (R, K, m).  ``r`` is at
    least 1 and below 2 after its first value, so the log-sum is taken once
    from the running product instead of once per step.

    ``start`` (R,) right-aligns rows of different lengths: row i's series
    begins at column ``start[i]``; earlier columns are padding and leave the
    recursion at its initial state, so each row is computed exactly as if it
    were alone.
    """
    rows, m = w.shape
    shape = np.broadcast_shapes(np.shape(phi), np.shape(theta), (rows, 1))
    phi = np.broadcast_to(phi, shape).astype(dtype)
    theta = np.broadcast_to(theta, shape).astype(dtype)
    w = w.astype(dtype, copy=False)
    r0 = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi)
    r = r0.copy()
    th2 = theta * theta
    h = np.zeros(shape, dtype)
    s = np.zeros(shape, dtype)
    prod = np.ones(shape, np.float64)
    e = np.empty(shape, dtype)
    inv = np.empty(shape, dtype)
    tmp = np.empty(shape, dtype)
    errors = np.moveaxis(np.zeros((m,) + shape), 0, -1) if keep_errors else None
    first = 0 if start is None else int(start.min())
    for t in range(first, m):
        wt = w[:, t:t + 1]
        np.subtract(wt, h, out=e)
        np.divide(1.0, r, out=inv)
        if start is not None and t < start.max():
            live = (start <= t)[:, None]
            e = np.where(live, e, 0.0).astype(dtype)
            s += e * e * inv
            prod *= np.where(live, r, 1.0)
            if keep_errors:
                errors[..., t] = e
            h = np.where(live, phi * wt + theta * e * inv, 0.0).astype(dtype)
            r = np.where(live, 1.0 + th2 - th2 * inv, r0).astype(dtype)
            continue
        np.multiply(e, e, out=tmp)
        tmp *= inv
        s += tmp
        prod *= r
        if keep_errors:
            errors[..., t] = e
        np.multiply(theta, e, out=h)
        h *= inv
        np.multiply(phi, wt, out=tmp)
        h += tmp
        np.multiply(th2, inv, out=tmp)
        np.subtract(1.0 + th2, tmp, out=r)
    return s.astype(np.float64), np.log(prod), h.astype(np.float64), errors


def _objective(w: np.ndarray, phi: np.ndarray, theta: np.ndarray, dtype=np.float64,
               start: np.ndarray | None = None) -> np.ndarray:
    m = w.shape[1] if start is None else (w.shape[1] - start)[:, None].astype(float)
    s, slr, _, _ = innovations(w, phi, theta, dtype=dtype, start=start)
    with np.errstate(divide="ignore", invalid="ignore"):
        obj = m * np.log(s / m) + slr
    return np.where(np.isfinite(obj), obj, np.inf)


def _filtered(w: np.ndarray, theta: np.ndarray, start: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """What the likelihood needs to know of each series at ``theta`` (K, R) or (K, 1), whatever phi is.

    ``w`` (m, R) holds a series per column.  With ``p[t] = w[t] - theta*p[t-1]``
    and ``d[t] = (-theta)^(t-1)`` these are p[m], sum(p[t]^2),
    sum(p[t]*p[t-1]), sum(p[t]*d[t]) and d[m+1].
    """
    shape = np.broadcast_shapes(theta.shape, (1, w.shape[1]))
    p, new, tmp = np.zeros(shape), np.empty(shape), np.empty(shape)
    squares, products, first = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    d = np.ones(theta.shape)
    begun = 0 if start is None else start.max()
    for t in range(0 if start is None else start.min(), w.shape[0]):
        np.multiply(p, theta, out=new)
        np.subtract(w[t], new, out=new)
        if t < begun:
            new *= start <= t
        squares += np.multiply(new, new, out=tmp)
        products += np.multiply(new, p, out=tmp)
        first += np.multiply(new, d, out=tmp)
        d = d * -theta if t >= begun else np.where(start <= t, d * -theta, 1.0)
        p, new = new, p
    return p, squares, products, first, d


def _sliding(w: np.ndarray, length: int, theta: float) -> tuple[np.ndarray, ...]:
    """``_filtered`` at one theta for every window of ``length`` values in the series ``w``.

    The sums of two neighbouring windows give those of both together, so windows
    are doubled until they are long enough, and all series that overlap share the
    work.  Nothing outside a window enters its sums.
    """
    def join(left, a, right, b):
        # The right window starts from the left one's last p instead of 0: each of its p[t] grows by carry*d[t].
        n = w.size - a - b + 1
        p, squares, products, lagged = (x[:n] for x in left)
        p2, squares2, products2, lagged2 = (x[a:a + n] for x in right)
        end, opening = (-theta) ** b, w[a:a + n]
        both, shifted = (1.0 - end * end) / (1.0 - theta * theta), -theta * (1.0 - theta ** (2 * b - 2)) / (1.0 - theta * theta)
        carry = -theta * p
        first = opening - theta * lagged2
        grown = first + carry * both
        return (p2 + end * p,
                squares + squares2 + carry * (first + grown),
                products + products2 + p * (opening + carry) + carry * (lagged2 - theta * first - end * p2 + carry * shifted),
                lagged + (-theta) ** (a - 1) * grown)

    block, size, done, have = (w, w * w, np.zeros(w.size), np.zeros(w.size)), 1, None, 0
    while True:
        if length & size:
            done, have = (block if done is None else join(done, have, block, size)), have + size
        if have == length:
            p, squares, products, lagged = done
            return p, squares, products, w[:p.size] - theta * lagged, np.array((-theta) ** length)
        block, size = join(block, size, block, size), 2 * size


def _best_phi(w: np.ndarray, theta: np.ndarray, start: np.ndarray | None = None,
              near: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The arc sine of the best phi for each ``theta`` (K, R) or (K, 1), and the objective there; both (K, R).

    With ``near`` (R,) the search starts from there instead of looking at the whole grid.
    """
    m = float(w.shape[0]) if start is None else w.shape[0] - start.astype(float)
    return _search_phi(_filtered(w, theta, start), theta, m, near)


def _scan(w: np.ndarray, places: np.ndarray, length: int) -> Callable[[float], tuple[np.ndarray, ...]]:
    """The ``scan`` of ``fit_arma11`` for windows that begin at ``places`` of one series."""
    def sums(theta: float) -> tuple[np.ndarray, ...]:
        *found, d = _sliding(w, length, theta)
        return *(x[places] for x in found), d
    return sums


def _search_phi(sums: tuple[np.ndarray, ...], theta: np.ndarray, m: float | np.ndarray,
                near: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The same from the ``sums`` that ``_filtered`` gives for series of ``m`` values."""
    p, squares, products, first, d = sums
    weight = (1.0 - d * d) / (1.0 - theta * theta)
    lagged_squares = squares - p * p
    lagged_first = -theta * first - p * d

    def spread(phi):
        """S times the m-th root of the product of all r[t]: it grows with the objective."""
        stationary = 1.0 - phi * phi
        before = (phi + theta) ** 2
        scale = stationary + before * weight
        s = first - phi * lagged_first
        s *= s
        s *= -before / scale
        s += squares
        s += phi * (phi * lagged_squares - 2.0 * products)
        s *= (scale / stationary) ** (1.0 / m)
        return np.where(s > 0, s, np.inf)

    step = ANGLES[1] - ANGLES[0]
    if near is None:
        angle, best = np.zeros(squares.shape), np.full(squares.shape, np.inf)
        for x in ANGLES:
            value = spread(BOUND * np.sin(x))
            np.copyto(angle, x, where=value < best)
            np.minimum(best, value, out=best)
    else:
        angle = np.broadcast_to(near, squares.shape)
        best = spread(BOUND * np.sin(angle))
    for _ in range(HALVINGS):
        step /= 2.0
        middle = angle
        for x in (middle - step, middle + step):
            value = spread(BOUND * np.sin(x))
            angle = np.where(value < best, x, angle)
            best = np.minimum(best, value)
    return angle, m * np.log(best / m)


def _on_grid(places: np.ndarray) -> np.ndarray:
    """Grid points for places up to one beyond its ends: there the sine is even, so it is the point before the end."""
    return ANGLES.size - 1 - abs(ANGLES.size - 1 - abs(places))


def _scan_phi(sums: tuple[np.ndarray, ...], theta: float, m: float | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best phi of the grid for each series of ``m`` values at one theta, as its arc sine, and the objective there.

    This is ``spread`` of ``_search_phi`` multiplied out.  Its factors do not
    depend on the values, so for series of one length a matrix product gives it.
    """
    p, squares, products, first, d = sums
    lagged_first = -theta * first - p * d
    phi = BOUND * np.sin(ANGLES)[:, None]
    stationary, before = 1.0 - phi * phi, (phi + theta) ** 2
    scale = stationary + before * (1.0 - d * d) / (1.0 - theta * theta)
    share, root = before / scale, (scale / stationary) ** (1.0 / m)
    factors = np.stack([root * x for x in (1.0, phi * phi, -2.0 * phi, -share, 2.0 * share * phi, -share * phi * phi)])
    values = np.stack([squares, squares - p * p, products, first * first, first * lagged_first, lagged_first ** 2])
    spread = factors[..., 0].T @ values if np.ndim(m) == 0 else np.einsum("kpr,kr->pr", factors, values)
    best, rows = spread.argmin(axis=0), np.arange(squares.size)
    # A parabola through the point and its neighbours gives the minimum between grid points.
    left, low, right = (spread[_on_grid(best + i), rows] for i in (-1, 0, 1))
    bend = np.maximum(left + right - 2.0 * low, 1e-300)
    shift = 0.5 * (left - right) / bend
    low = low - 0.25 * (left - right) * shift
    return ANGLES[best] + shift * (ANGLES[1] - ANGLES[0]), m * np.log(np.where(low > 0, low, np.inf) / m)


def _between(x: np.ndarray, f: np.ndarray) -> np.ndarray:
    """Where to look next for a minimum between ``x[0]`` and ``x[2]``: the lowest point of the parabola through three points.

    Where that is no use, or hardly differs from the point in the middle, the wider side is halved.
    """
    left, right = x[1] - x[0], x[2] - x[1]
    with np.errstate(divide="ignore", invalid="ignore"):
        rise, fall = right * (f[0] - f[1]), left * (f[2] - f[1])
        new = x[1] + 0.5 * (right * rise - left * fall) / (rise + fall)
        good = (new > x[0]) & (new < x[2]) & (abs(new - x[1]) > 0.01 * np.minimum(left, right))
    return np.where(good, new, x[1] + 0.5 * np.where(right > left, right, -left))


def fit_arma11(w: np.ndarray, start: np.ndarray | None = None,
               scan: Callable[[float], tuple[np.ndarray, ...]] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood (phi, theta) for each row of differences ``w`` (R, m).

    The likelihood can have several basins (a flat ridge where phi and theta
    nearly cancel, minima on the boundary).  So the search looks around each
    of the best ``STARTS`` local minima over the grid of theta that are within
    ``START_GAP`` of the best one.  ``scan`` gives the sums of all rows at one
    theta of the grid, if there is a shorter way than a pass over each row.
    """
    rows, width = w.shape
    columns = np.ascontiguousarray(w.T, dtype=float)
    m = np.full(rows, float(width)) if start is None else width - start.astype(float)
    scan = scan or (lambda theta: tuple(x[0] for x in _filtered(columns, np.array([[theta]]), start)))
    sums, phis, grid = [], np.empty((ANGLES.size, rows)), np.empty((ANGLES.size, rows))
    for i, theta in enumerate(BOUND * np.sin(ANGLES)):
        sums.append(scan(theta))
        phis[i], grid[i] = _scan_phi(sums[i], theta, float(width) if start is None else m)
    sums = [np.stack([np.broadcast_to(x, rows) for x in kind]) for kind in zip(*sums)]
    padded = np.pad(grid, ((1, 1), (0, 0)), constant_values=np.inf)
    minima = np.where((grid <= padded[:-2]) & (grid <= padded[2:]), grid, np.inf)
    order = np.argsort(minima, axis=0)[:STARTS]
    phi, theta, best = np.zeros(rows), np.zeros(rows), np.full(rows, np.inf)
    for nth in order:
        value = minima[nth, np.arange(rows)]
        todo = np.flatnonzero(np.isfinite(value) & (value - minima[order[0], np.arange(rows)] < START_GAP))
        if not todo.size:
            break
        series, begins = np.ascontiguousarray(columns[:, todo]), None if start is None else start[todo]
        places = _on_grid(nth[todo] + np.array([[-1], [0], [1]]))
        x = ANGLES[nth[todo]] + (ANGLES[1] - ANGLES[0]) * np.array([[-1], [0], [1]])
        (_, at_phi, _), f = _search_phi([kind[places, todo] for kind in sums], BOUND * np.sin(x), m[todo], near=phis[places, todo])
        for _ in range(NARROWINGS):
            new = _between(x, f)
            new_at, value = (y[0] for y in _best_phi(series, BOUND * np.sin(new)[None, :], begins, near=at_phi))
            lower = value < f[1]
            at_phi = np.where(lower, new_at, at_phi)
            beyond = lower == (new > x[1])
            x, f = (np.stack([np.where(beyond, other, old[0]), middle, np.where(beyond, old[2], other)])
                    for old, middle, other in ((x, np.where(lower, new, x[1]), np.where(lower, x[1], new)),
                                               (f, np.where(lower, value, f[1]), np.where(lower, f[1], value))))
        win = f[1] < best[todo]
        phi[todo[win]], theta[todo[win]], best[todo[win]] = BOUND * np.sin(at_phi[win]), BOUND * np.sin(x[1, win]), f[1, win]
    return phi, theta


def _predict(y: np.ndarray, phi: np.ndarray, theta: np.ndarray,
             start: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forecast and residual spread for training rows ``y`` (R, n) at given parameters.

    With ``start``, row i's series is ``y[i, start[i]:]`` (right-aligned).
    """
    w = np.asfortranarray(np.diff(y, axis=1))
    _, _, h, e = innovations(w, phi[:, None], theta[:, None], keep_errors=True, start=start)
    pred = y[:, -1] + h[:, 0]
    if start is None:
        resid = np.concatenate([y[:, :1], e[:, 0, :]], axis=1)
        return pred, resid.std(axis=1)
    rows = np.arange(y.shape[0])
    first = y[rows, start]
    live = np.arange(w.shape[1])[None, :] >= start[:, None]
    errs = np.where(live, e[:, 0, :], 0.0)
    count = live.sum(axis=1) + 1.0
    mean = (first + errs.sum(axis=1)) / count
    var = ((first - mean) ** 2 + (np.where(live, errs - mean[:, None], 0.0) ** 2).sum(axis=1)) / count
    return pred, np.sqrt(var)


def _as_arrow(histories: pd.Series) -> pa.Array:
    return pa.array([None if h is None else np.asarray(h, dtype=np.int64) for h in histories],
                    type=pa.list_(pa.int64()))


def _as_frame(pred: pa.Array, sigma: pa.Array) -> pd.DataFrame:
    return pd.DataFrame({"predicted_delay": pred.to_pandas(types_mapper=pd.ArrowDtype).astype("Float64"),
                         "sigma": sigma.to_pandas(types_mapper=pd.ArrowDtype).astype("Float64")})


def forecast_fitted(histories: pd.Series) -> pd.DataFrame:
    """Fitted ARIMA(1,1,1) one-step forecast and sigma for each history (current value last)."""
    return _as_frame(*_forecast_arrays(_as_arrow(histories), None, None))


def _history_groups(hist: pa.Array):
    """Split an Arrow list array of histories into scoring groups without per-row Python.

    Yields (row indices, training matrix, start, places) where ``start`` is None
    for the group of the most common length and a per-row offset for the
    right-aligned group of all other lengths.  ``places`` is where each row
    begins in the shared values if most of them overlap, else None.  NULL
    histories (rows not ready to score) and ones too short to difference are
    left out.
    """
    if isinstance(hist, pa.ChunkedArray):
        hist = hist.combine_chunks()
    offsets = hist.offsets.to_numpy()
    values = hist.values.to_numpy(zero_copy_only=False).astype(float)
    lengths = np.diff(offsets)
    lengths = np.where(hist.is_null().to_numpy(zero_copy_only=False), 0, lengths)
    yield from _series_groups(values, offsets[:-1], lengths)


def _series_groups(values: np.ndarray, offsets: np.ndarray, lengths: np.ndarray):
    """The same for series given by their place in ``values``; they may overlap."""
    usable = np.nonzero(lengths >= 3)[0]
    if not usable.size:
        return
    common = np.bincount(lengths[usable]).argmax()
    full = usable[lengths[usable] == common]
    overlap = full.size * OVERLAP > len(values)
    yield full, values[offsets[full, None] + np.arange(common - 1)[None, :]], None, offsets[full] if overlap else None
    rest = usable[lengths[usable] != common]
    if rest.size:
        width = int(lengths[rest].max()) - 1
        start = (width - (lengths[rest] - 1)).astype(np.int64)
        col = np.arange(width)[None, :] - start[:, None]
        idx = np.clip(offsets[rest, None] + col, 0, len(values) - 1)
        y = np.where(col >= 0, values[idx], 0.0)
        yield rest, y, start, None


def _forecast_arrays(hist: pa.Array, phi: float | None, theta: float | None):
    values = hist.combine_chunks().values if isinstance(hist, pa.ChunkedArray) else hist.values
    pred, sigma = _forecast_groups(len(hist), values.to_numpy(zero_copy_only=False), _history_groups(hist), phi, theta)
    return pa.array(pred, pa.float64(), from_pandas=True), pa.array(sigma, pa.float64(), from_pandas=True)


def forecast_series(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, phi: float | None = None,
                    theta: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forecast and sigma for windows of one series; NaN where a window is too short or its fit fails.

    Window i is ``lengths[i]`` values from ``starts[i]`` on, the current value last.
    """
    return _forecast_groups(len(starts), values, _series_groups(values, starts, lengths), phi, theta)


def _forecast_groups(rows: int, values: np.ndarray, groups, phi: float | None,
                     theta: float | None) -> tuple[np.ndarray, np.ndarray]:
    steps = np.diff(values.astype(float))
    pred = np.full(rows, np.nan)
    sigma = np.full(rows, np.nan)
    for idx, y, start, places in groups:
        if phi is None:
            w = np.diff(y, axis=1)
            if start is None:
                flat = np.all(w == 0, axis=1)
            else:
                live = np.arange(w.shape[1])[None, :] >= start[:, None]
                flat = np.all((w == 0) | ~live, axis=1)
            pred[idx[flat]] = y[flat, -1]
            sigma[idx[flat]] = 0.0
            keep = ~flat
            if keep.any():
                sub = None if start is None else start[keep]
                p_, t_ = fit_arma11(w[keep], sub, None if places is None else _scan(steps, places[keep], w.shape[1]))
                pred[idx[keep]], sigma[idx[keep]] = _predict(y[keep], p_, t_, sub)
        else:
            pred[idx], sigma[idx] = _predict(y, np.full(idx.size, phi), np.full(idx.size, theta), start)
    pred[~np.isfinite(pred)] = np.nan
    sigma[~(np.isfinite(pred) & np.isfinite(sigma))] = np.nan
    return pred, sigma


def check_coefficients(phi: float, theta: float) -> None:
    if not (-1 < phi < 1 and -1 < theta < 1):
        raise ValueError("phi and theta must lie strictly between -1 and 1")

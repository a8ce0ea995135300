"""Automatic non-seasonal ARIMA for many series: KPSS differencing and stepwise order search.

Follows the stepwise procedure of Hyndman and Khandakar (2008): choose ``d`` by
repeated KPSS tests at the 5% level, start from (2,d,2), (0,d,0), (1,d,0) and
(0,d,1), then move to neighbouring orders and toggle the constant while the AIC
improves.  Each candidate is fitted by conditional sum of squares from
Hannan-Rissanen starting values with a damped Gauss-Newton refinement; every
candidate is scored on the same observations.  Non-stationary or non-invertible
fits are rejected, and (0,d,0) with a constant always remains as a fallback.

Every series has its own search.  The searches advance side by side, and the series that try the
same order next are fitted together: arrays are shaped ``(series, months)``.
"""

from __future__ import annotations

from collections.abc import Generator

import numpy as np

Order = tuple[int, int, bool]

KPSS_CRITICAL_5PCT = 0.463


def kpss_stat(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Bartlett long-run variance."""
    n = len(x)
    e = x - x.mean()
    if n < 3 or np.allclose(e, 0.0):
        return 0.0
    s = np.cumsum(e)
    lags = int(np.ceil(np.sqrt(n) * 0.75)) if n > 10 else 1
    lags = min(lags, n - 1)
    lrv = (e @ e) / n
    for k in range(1, lags + 1):
        w = 1.0 - k / (lags + 1.0)
        lrv += 2.0 * w * (e[k:] @ e[:-k]) / n
    if lrv <= 0:
        return 0.0
    return float((s @ s) / (n * n * lrv))


def choose_d(y: np.ndarray, max_d: int = 2) -> int:
    d = 0
    x = y.astype(float)
    while d < max_d and len(x) > 3 and kpss_stat(x) > KPSS_CRITICAL_5PCT:
        x = np.diff(x)
        d += 1
    return d


def _residuals(w: np.ndarray, params: np.ndarray, p: int, q: int, const: bool) -> np.ndarray:
    """Conditional residuals (series, trials, n) of ARMA(p, q) for each series' parameter rows; zero before ``t = p``."""
    n = w.shape[1]
    phi, theta, c = _unpack(params, p, q, const)
    phi, theta = (np.ascontiguousarray(of.transpose(2, 0, 1)) for of in (phi, theta[..., ::-1]))
    months = np.ascontiguousarray(w.T)[:, :, None]
    # Months come first, after q months without errors, as each needs those before it.
    e = np.zeros((q + n, *params.shape[:2]))
    u = e[q + p :]
    np.subtract(months[p:], c, out=u)
    for i in range(p):
        u -= phi[i] * months[p - 1 - i : n - 1 - i]
    if q:
        terms = np.empty_like(theta)
        for t in range(q + p, q + n):
            np.multiply(theta, e[t - q : t], out=terms)
            e[t] -= terms[0] if q == 1 else np.add.reduce(terms)
    return np.ascontiguousarray(e[q:].transpose(1, 2, 0))


def _roots_ok(coef: np.ndarray, sign: float) -> np.ndarray:
    """For each row of lag coefficients whether all roots of its polynomial lie outside the unit circle."""
    rows, k = coef.shape
    ok = np.isfinite(coef).all(axis=1)
    if k == 0:
        return ok
    # The eigenvalues of the companion matrix are the inverse roots.
    companion = np.zeros((rows, k, k))
    companion[:, np.arange(1, k), np.arange(k - 1)] = 1.0
    companion[ok, 0, :] = -sign * coef[ok]
    return ok & (np.abs(np.linalg.eigvals(companion)).max(axis=1) < 1.0 / (1.0 + 1e-6))


def _least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Least-squares coefficients (of least norm) for each series' design matrix."""
    return (np.linalg.pinv(x, rcond=np.finfo(float).eps * max(x.shape[1:])) @ y[:, :, None])[:, :, 0]


def _lags(w: np.ndarray, count: int, start: int) -> list[np.ndarray]:
    return [w[:, start - i - 1 : w.shape[1] - i - 1] for i in range(count)]


def _hannan_rissanen(w: np.ndarray, p: int, q: int, const: bool) -> np.ndarray:
    rows, n = w.shape
    m = min(max(p + q + 2, 4), max(1, n // 4))
    resid = np.zeros((rows, n))
    if q > 0 and n > m + 2:
        x = np.stack([np.ones((rows, n - m)), *_lags(w, m, m)], axis=2)
        resid[:, m:] = w[:, m:] - (x @ _least_squares(x, w[:, m:])[:, :, None])[:, :, 0]
    start = max(p, q + (m if q > 0 else 0))
    if n - start <= p + q + 1:
        return np.zeros((rows, p + q + int(const)))
    # The constant comes last, as in every parameter row.
    x = np.stack([*_lags(w, p, start), *_lags(resid, q, start), *[np.ones((rows, n - start))] * const], axis=2)
    return _least_squares(x, w[:, start:])


def _unpack(params: np.ndarray, p: int, q: int, const: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return params[..., :p], params[..., p : p + q], params[..., p + q] if const else np.zeros(params.shape[:-1])


def fit_css_batch(w: np.ndarray, p: int, q: int, const: bool, score_from: int, iters: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CSS fits of ARMA(p, q) with optional constant to each row of ``w``: ``(params, sse, accepted)``."""
    k = p + q + int(const)
    rows, n = w.shape

    def errors(of: np.ndarray, params: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):  # far-off trial coefficients overflow; such steps are rejected
            return _residuals(of, params, p, q, const)[:, :, score_from:]

    def squares(e: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            return np.einsum("it,it->i", e, e)

    if q == 0 and k:
        # Without MA terms the conditional sum of squares is ordinary least squares on the scored rows.
        x = np.stack([*_lags(w, p, score_from), *[np.ones((rows, n - score_from))] * const], axis=2)
        params = _least_squares(x, w[:, score_from:])
        return params, squares(errors(w, params[:, None])[:, 0]), _roots_ok(params[:, :p], -1.0)
    params = _hannan_rissanen(w, p, q, const) if k else np.zeros((rows, 0))
    eps = 1e-6
    probes = np.vstack([np.zeros(k), eps * np.eye(k)])
    trials = errors(w, params[:, None] + probes)
    best, lam = squares(trials[:, 0]), np.full(rows, 1e-3)
    going = np.flatnonzero(np.isfinite(trials).all(axis=(1, 2))) if k else np.empty(0, int)
    for _ in range(iters):
        if not len(going):
            break
        # A rejected step leaves the trials as they are; the next one is shorter.
        own = trials[going]
        jac = (own[:, 1:] - own[:, :1]) / eps
        jtj = jac @ jac.transpose(0, 2, 1)
        damping = lam[going, None] * (np.einsum("ijj->ij", jtj) + 1e-12)
        step = np.linalg.solve(jtj + damping[:, :, None] * np.eye(k), -jac @ own[:, 0, :, None])[:, :, 0]
        tried = params[going] + step
        new = errors(w[going], tried[:, None] + probes)
        s_new = squares(new[:, 0])
        better = np.isfinite(s_new) & (s_new < best[going])
        gain = (best[going] - s_new) / np.maximum(best[going], 1e-12)
        lam[going] = np.where(better, np.maximum(lam[going] / 10, 1e-9), lam[going] * 10)
        done = np.where(better, (gain < 1e-10) | ~np.isfinite(new).all(axis=(1, 2)), lam[going] > 1e6)
        moved = going[better]
        params[moved], best[moved], trials[moved] = tried[better], s_new[better], new[better]
        going = going[~done]
    phi, theta, _ = _unpack(params, p, q, const)
    return params, best, _roots_ok(phi, -1.0) & _roots_ok(theta, 1.0) & np.isfinite(best)


def fit_css(w: np.ndarray, p: int, q: int, const: bool, score_from: int, iters: int = 30) -> tuple[np.ndarray, float] | None:
    """``fit_css_batch`` for one series: ``(params, sse)``, or None when rejected."""
    params, sse, accepted = fit_css_batch(w[None, :], p, q, const, score_from, iters)
    return (params[0], float(sse[0])) if accepted[0] else None


def _aic(sse: np.ndarray, n_eff: int, k: int) -> np.ndarray:
    sigma2 = np.maximum(sse / n_eff, 1e-300)
    loglik = -0.5 * n_eff * (np.log(2 * np.pi * sigma2) + 1.0)
    return -2.0 * loglik + 2.0 * (k + 1)


def _forecast_w(w: np.ndarray, params: np.ndarray, p: int, q: int, const: bool, steps: int) -> np.ndarray:
    phi, theta, c = _unpack(params, p, q, const)
    e = list(_residuals(w, params[:, None], p, q, const)[:, 0].T)
    hist = list(w.T)
    for _ in range(steps):
        ar = sum(phi[:, i] * hist[-1 - i] for i in range(p))
        ma = sum(theta[:, j] * e[-1 - j] for j in range(q))
        hist.append(c + ar + ma)
        e.append(np.zeros(len(w)))
    return np.stack(hist[w.shape[1] :], axis=1)


def _integrate(y: np.ndarray, fw: np.ndarray, d: int) -> np.ndarray:
    if d == 0:
        return fw
    levels = [y.astype(float)]
    for _ in range(d - 1):
        levels.append(np.diff(levels[-1]))
    out = fw
    for lev in reversed(levels):
        out = lev[-1] + np.cumsum(out)
    return out


def _search(allow_const: bool, max_p: int, max_q: int, max_steps: int) -> Generator[Order, float, tuple[Order, float]]:
    """Stepwise search of one series: yields each order to fit, is sent its AIC, and returns the best with its AIC."""
    tried: dict[Order, float] = {}

    def consider(p: int, q: int, c: bool):
        key = (p, q, c)
        if key in tried or p < 0 or q < 0 or p > max_p or q > max_q or (c and not allow_const):
            return tried.get(key, np.inf)
        tried[key] = yield key
        return tried[key]

    for p, q in ((2, 2), (0, 0), (1, 0), (0, 1)):
        yield from consider(p, q, allow_const)
    yield from consider(0, 0, False)
    best = min(tried, key=tried.get)
    for _ in range(max_steps):
        p, q, c = best
        moves = [(p + dp, q + dq, c) for dp, dq in ((-1, 0), (1, 0), (0, -1), (0, 1), (-1, -1), (1, 1), (-1, 1), (1, -1))]
        moves.append((p, q, not c))
        improved = False
        for mv in moves:
            if (yield from consider(*mv)) < tried[best] - 1e-9:
                best = mv
                improved = True
                break
        if not improved:
            break
    return best, tried[best]


def _together(wanted: dict[int, tuple]) -> dict[tuple, list[int]]:
    """Series by what they want next."""
    groups: dict[tuple, list[int]] = {}
    for i, what in wanted.items():
        groups.setdefault(what, []).append(i)
    return groups


def auto_arima_batch(ys: np.ndarray, steps: int, max_p: int = 5, max_d: int = 2, max_q: int = 5, max_steps: int = 60) -> list[dict]:
    """Order, constant, AIC and ``steps`` forecasts of the stepwise-selected ARIMA for each row of ``ys``."""
    ys = np.asarray(ys, dtype=float)
    score_from = max_p
    found: list[dict] = [{} for _ in ys]
    ds, ws, searches, wanted = [], [], {}, {}
    for i, y in enumerate(ys):
        d = choose_d(y, max_d)
        w = np.diff(y, n=d) if d else y
        ds.append(d)
        ws.append(w)
        allow_const = d < 2
        if len(w) - score_from < 3 or np.allclose(w, w[0]):
            const = allow_const and not np.allclose(w, 0.0)
            fw = np.full(steps, w.mean() if const else 0.0)
            found[i] = {"p": 0, "d": d, "q": 0, "constant": bool(const), "aic": float("nan"), "forecast": _integrate(y, fw, d),
                        "params": np.array([w.mean()]) if const else np.zeros(0)}
        else:
            searches[i] = _search(allow_const, max_p, max_q, max_steps)
            wanted[i] = (d, *next(searches[i]))
    fits: dict[tuple[int, Order], np.ndarray] = {}
    chosen: dict[int, tuple] = {}
    waiting = _together(wanted)
    while waiting:
        # The order that most series wait for comes first; meanwhile others gather at the rarer ones.
        d, *order = what = max(waiting, key=lambda one: len(waiting[one]))
        members = waiting.pop(what)
        w = np.stack([ws[i] for i in members])
        params, sse, accepted = fit_css_batch(w, *order, score_from)
        aic = np.where(accepted, _aic(sse, w.shape[1] - score_from, params.shape[1]), np.inf)
        for i, own, score in zip(members, params, aic.tolist()):
            fits[i, tuple(order)] = own
            try:
                waiting.setdefault((d, *searches[i].send(score)), []).append(i)
            except StopIteration as end:
                best, found[i]["aic"] = end.value
                if not np.isfinite(found[i]["aic"]):
                    best = (0, 0, d < 2)
                    fits[i, best] = np.array([ws[i].mean()]) if d < 2 else np.zeros(0)
                chosen[i] = (d, *best)
    for (d, p, q, c), members in _together(chosen).items():
        params = np.stack([fits[i, (p, q, c)] for i in members])
        ahead = _forecast_w(np.stack([ws[i] for i in members]), params, p, q, c, steps)
        for i, own, fw in zip(members, params, ahead):
            found[i] |= {"p": p, "d": d, "q": q, "constant": bool(c), "forecast": _integrate(ys[i], fw, d), "params": own}
    return found


def auto_arima(y: np.ndarray, steps: int, max_p: int = 5, max_d: int = 2, max_q: int = 5, max_steps: int = 60) -> dict:
    """``auto_arima_batch`` for one series."""
    return auto_arima_batch(np.asarray(y, dtype=float)[None, :], steps, max_p, max_d, max_q, max_steps)[0]

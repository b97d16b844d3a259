"""ARIMA(1,1,1) for many short series at once, in NumPy.

Each series is differenced once, ``w_t = y_t - y_(t-1)``, and an ARMA(1,1)
with zero mean is fitted to ``w`` by exact Gaussian maximum likelihood using
the innovations algorithm (Brockwell and Davis, *Time Series: Theory and
Methods*, sections 5.2 and 8.7). With ``v_t = sigma^2 r_t``:

* ``p_1 = 0`` and ``r_1 = (1 + 2 phi theta + theta^2) / (1 - phi^2)``;
* ``p_(t+1) = phi w_t + theta (w_t - p_t) / r_t`` and
  ``r_(t+1) = 1 + theta^2 - theta^2 / r_t``;
* ``sigma^2`` is concentrated out, leaving ``m ln(S / m) + sum ln r_t`` with
  ``S = sum (w_t - p_t)^2 / r_t`` to minimise over ``(phi, theta)``.

The minimum is found on a fixed grid over the open square ``(-1, 1)^2``,
refined a few times around the best point, so the fit is deterministic and
vectorised over series and grid points together. Forecast differences are
``phi^(h-1) p_(m+1)``, summed onto the last observed level.
"""

from __future__ import annotations

import numpy as np

BOUND = 0.98
COARSE = 17
FINE = 7
REFINEMENTS = 4


def _objective(w: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Objective and one-step prediction after the data, for each series and grid point.

    ``w`` is ``(B, m)`` (series of equal length); ``phi`` and ``theta`` are
    ``(B, G)``. Returns the objective, ``p_(m+1)`` and ``S / m``, all ``(B, G)``.
    """
    m = w.shape[1]
    p = np.zeros_like(phi)
    r = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    s = np.zeros_like(phi)
    log_r = np.zeros_like(phi)
    theta2 = theta ** 2
    for t in range(m):
        wt = w[:, t][:, None]
        err = wt - p
        s += err ** 2 / r
        log_r += np.log(r)
        p = phi * wt + theta * err / r
        r = 1 + theta2 - theta2 / r
    with np.errstate(divide="ignore", invalid="ignore"):
        obj = m * np.log(s / m) + log_r
    return obj, p, s / m


def fit_arma11(w: np.ndarray):
    """Grid-refined maximum-likelihood ``(phi, theta, sigma2, p_next)`` per series of ``w``."""
    b = w.shape[0]
    axis = np.linspace(-BOUND, BOUND, COARSE)
    gp, gt = np.meshgrid(axis, axis, indexing="ij")
    phi = np.broadcast_to(gp.ravel(), (b, gp.size)).copy()
    theta = np.broadcast_to(gt.ravel(), (b, gt.size)).copy()
    step = axis[1] - axis[0]
    rows = np.arange(b)
    for it in range(REFINEMENTS + 1):
        obj, p_next, sigma2 = _objective(w, phi, theta)
        obj = np.where(np.isfinite(obj), obj, np.inf)
        k = np.argmin(obj, axis=1)
        best_phi, best_theta = phi[rows, k], theta[rows, k]
        best = (best_phi, best_theta, sigma2[rows, k], p_next[rows, k])
        if it == REFINEMENTS:
            break
        local = np.linspace(-step, step, FINE)
        lp, lt = np.meshgrid(local, local, indexing="ij")
        phi = np.clip(best_phi[:, None] + lp.ravel()[None, :], -0.999, 0.999)
        theta = np.clip(best_theta[:, None] + lt.ravel()[None, :], -0.999, 0.999)
        step = local[1] - local[0]
    return best


def forecast_arima111(levels: list[np.ndarray], horizon: int):
    """Fit and forecast each level series.

    Returns ``(ok, forecasts, phi, theta, sigma2)``; ``ok`` is False for series
    that need another method: fewer than five points, constant differences,
    or a non-finite fit. ``forecasts`` is ``(B, horizon)``. Series of equal
    length are fitted together.
    """
    b = len(levels)
    out = np.full((b, horizon), np.nan)
    phi = np.full(b, np.nan)
    theta = np.full(b, np.nan)
    sigma2 = np.full(b, np.nan)
    diffs = [np.diff(np.asarray(y, dtype=float)) for y in levels]
    usable = np.array([len(d) >= 4 and np.ptp(d) > 0 for d in diffs], dtype=bool)
    by_length: dict[int, list[int]] = {}
    for i in np.flatnonzero(usable):
        by_length.setdefault(len(diffs[i]), []).append(i)
    steps = np.arange(horizon)
    for idx in by_length.values():
        idx = np.array(idx)
        w = np.stack([diffs[i] for i in idx])
        f_phi, f_theta, f_sigma2, p_next = fit_arma11(w)
        last = np.array([float(levels[i][-1]) for i in idx])
        ahead = p_next[:, None] * f_phi[:, None] ** steps[None, :]
        out[idx] = last[:, None] + np.cumsum(ahead, axis=1)
        phi[idx], theta[idx], sigma2[idx] = f_phi, f_theta, f_sigma2
    ok = usable & np.all(np.isfinite(out), axis=1) & np.isfinite(sigma2)
    return ok, out, phi, theta, sigma2


def forecast_variance(phi: np.ndarray, theta: np.ndarray, sigma2: np.ndarray, horizon: int) -> np.ndarray:
    """h-step forecast error variance of the levels, ``(B, horizon)``.

    The ARMA(1,1) weights are ``psi_0 = 1`` and ``psi_i = (phi + theta) phi^(i-1)``;
    differencing once sums them, and the variance h steps ahead is
    ``sigma^2 * sum_(j<h) (sum_(i<=j) psi_i)^2``.
    """
    i = np.arange(horizon)
    psi = np.where(i[None, :] == 0, 1.0, (phi + theta)[:, None] * phi[:, None] ** np.maximum(i - 1, 0)[None, :])
    level_psi = np.cumsum(psi, axis=1)
    return sigma2[:, None] * np.cumsum(level_psi ** 2, axis=1)

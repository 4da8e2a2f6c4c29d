"""Statistical building blocks as Column expressions (and small NumPy helpers)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_365 = math.sqrt(365.0)
SQRT_252 = math.sqrt(252.0)

# Wichura (1988), algorithm AS241 (PPND16): rational approximations of the
# standard normal quantile.  Coefficients from the highest power down.
_AS241_CENTRAL_NUM = [2.5090809287301226727e+3, 3.3430575583588128105e+4, 6.7265770927008700853e+4,
                      4.5921953931549871457e+4, 1.3731693765509461125e+4, 1.9715909503065514427e+3,
                      1.3314166789178437745e+2, 3.3871328727963666080e+0]
_AS241_CENTRAL_DEN = [5.2264952788528545610e+3, 2.8729085735721942674e+4, 3.9307895800092710610e+4,
                      2.1213794301586595867e+4, 5.3941960214247511077e+3, 6.8718700749205790830e+2,
                      4.2313330701600911252e+1, 1.0]
_AS241_MID_NUM = [7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1,
                  1.27045825245236838258e+0, 3.64784832476320460504e+0, 5.76949722146069140550e+0,
                  4.63033784615654529590e+0, 1.42343711074968357734e+0]
_AS241_MID_DEN = [1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2,
                  1.48103976427480074590e-1, 6.89767334985100004550e-1, 1.67638483018380384940e+0,
                  2.05319162663775882187e+0, 1.0]
_AS241_TAIL_NUM = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3,
                   2.65321895265761230930e-2, 2.96560571828504891230e-1, 1.78482653991729133580e+0,
                   5.46378491116411436990e+0, 6.65790464350110377720e+0]
_AS241_TAIL_DEN = [2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5,
                   7.86869131145613259100e-4, 1.48753612908506148525e-2, 1.36929880922735805310e-1,
                   5.99832206555887937690e-1, 1.0]


def _horner(coeffs: list[float], r: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * r + F.lit(c)
    return acc


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1), evaluated inside the JVM."""
    q = p - 0.5
    r_c = F.lit(0.180625) - q * q
    central = q * _horner(_AS241_CENTRAL_NUM, r_c) / _horner(_AS241_CENTRAL_DEN, r_c)
    r = F.sqrt(-F.log(F.when(q <= 0, p).otherwise(F.lit(1.0) - p)))
    mid = _horner(_AS241_MID_NUM, r - 1.6) / _horner(_AS241_MID_DEN, r - 1.6)
    tail = _horner(_AS241_TAIL_NUM, r - 5.0) / _horner(_AS241_TAIL_DEN, r - 5.0)
    outer = F.when(r <= 5.0, mid).otherwise(tail)
    outer = F.when(q < 0, -outer).otherwise(outer)
    return F.when(F.abs(q) <= 0.425, central).otherwise(outer)


def paired(x: Column, y: Column) -> tuple[Column, Column]:
    """Both columns restricted to rows where both are present."""
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL for n < 2 or zero variance."""
    px, py = paired(x, y)
    den = F.stddev_samp(px) * F.stddev_samp(py)
    return F.when(den > 0, F.covar_samp(px, py) / den)


def chi2_sf(x: float, k: int) -> float:
    """Upper-tail probability of a chi-square variable with integer ``k`` degrees of freedom."""
    if x <= 0:
        return 1.0
    if k % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, k // 2):
            term *= (x / 2.0) / i
            total += term
        return min(1.0, math.exp(-x / 2.0) * total)
    total = math.erfc(math.sqrt(x / 2.0))
    if k > 1:
        term = math.sqrt(2.0 * x / math.pi) * math.exp(-x / 2.0)
        acc = term
        for i in range(1, (k - 1) // 2):
            term *= x / (2 * i + 1)
            acc += term
        total += acc
    return min(1.0, total)


def digamma(x: np.ndarray) -> np.ndarray:
    """Digamma for positive arguments: recurrence up to 6, then the asymptotic series."""
    x = np.asarray(x, dtype="float64").copy()
    out = np.zeros_like(x)
    while True:
        small = x < 6.0
        if not small.any():
            break
        out[small] -= 1.0 / x[small]
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132))))
    return out + np.log(x) - 0.5 * inv - series

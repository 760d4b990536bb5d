"""Standard normal tail probability and quantile as Column expressions.

Spark has no built-in normal distribution function, and GWAS P values reach
far below 1e-300, so ``1 - cdf`` loses everything.  The tail is computed
directly through erfc: a Taylor series of erf below x = 2 and a continued
fraction of erfc above it (relative error about 1e-13 everywhere).  The
quantile uses the rational approximation of Wichura (1988), algorithm AS241,
which keeps full relative precision down to the smallest doubles.  Both stay
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SERIES_CUTOFF = 2.0
_SERIES_TERMS = 32
_CONTFRAC_TERMS = 60
_SQRT_PI = math.sqrt(math.pi)
_SQRT2 = math.sqrt(2.0)


def _erfc_series(x: Column) -> Column:
    """1 - erf(x) from the Taylor series of erf; accurate for 0 <= x < 2."""
    x2 = x * x
    total = F.lit(0.0)
    coef = 1.0
    # term n = (-1)^n x^(2n+1) / (n! (2n+1)); powers of x2 built by Horner.
    poly = F.lit(0.0)
    for n in reversed(range(_SERIES_TERMS)):
        coef = ((-1.0) ** n) / (math.factorial(n) * (2 * n + 1))
        poly = poly * x2 + F.lit(coef)
    total = x * poly
    return F.lit(1.0) - F.lit(2.0 / _SQRT_PI) * total


def _erfc_contfrac(x: Column) -> Column:
    """erfc(x) = exp(-x^2)/sqrt(pi) / (x + (1/2)/(x + 1/(x + (3/2)/(x + ...)))),
    evaluated from the innermost term outwards; accurate for x >= 2."""
    f = x
    for k in range(_CONTFRAC_TERMS, 0, -1):
        f = x + F.lit(k / 2.0) / f
    return F.exp(-(x * x)) / F.lit(_SQRT_PI) / f


def erfc_nonneg(x: Column) -> Column:
    """erfc for x >= 0 (infinite x gives 0).  ``x`` should be a column
    reference: the series refer to it about a hundred times."""
    return (
        F.when(x == F.lit(float("inf")), F.lit(0.0))
        .when(x < F.lit(_SERIES_CUTOFF), _erfc_series(x))
        .otherwise(_erfc_contfrac(x))
    )


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``: the value is written once in
    the plan however often the body uses it.

    Catalyst inlines column aliases into later projections and pushed-down
    filters, so a long series over an aliased input would repeat the input's
    whole expression at every use; a one-element ``transform`` binds it as a
    lambda variable instead."""
    return F.transform(F.array(value), body).getItem(0)


def two_sided_p(z) -> Column:
    """2 * Phi(-|z|): the two-sided P value of a standard normal statistic.

    Null or NaN z gives null; infinite z gives 0; z = 0 gives 1."""
    z = F.col(z) if isinstance(z, str) else z

    def tail(x):
        return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double")).otherwise(erfc_nonneg(x))

    return let(F.abs(z) / F.lit(_SQRT2), tail)


def with_two_sided_p(df: DataFrame, z: Column, out: str) -> DataFrame:
    """``df`` with ``out`` = two_sided_p(z)."""
    return df.withColumn(out, two_sided_p(z))


# Coefficients of Wichura's AS241 (PPND16) rational approximations, highest
# degree first: central region |p - 0.5| <= 0.425, then the two tail regions.
_AS241_CENTRAL_NUM = [
    2.5090809287301226727e3, 3.3430575583588128105e4, 6.7265770927008700853e4,
    4.5921953931549871457e4, 1.3731693765509461125e4, 1.9715909503065514427e3,
    1.3314166789178437745e2, 3.3871328727963666080e0,
]
_AS241_CENTRAL_DEN = [
    5.2264952788528545610e3, 2.8729085735721942674e4, 3.9307895800092710610e4,
    2.1213794301586595867e4, 5.3941960214247511077e3, 6.8718700749205790830e2,
    4.2313330701600911252e1, 1.0,
]
_AS241_NEAR_NUM = [
    7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1,
    1.27045825245236838258e0, 3.64784832476320460504e0, 5.76949722146069140550e0,
    4.63033784615654529590e0, 1.42343711074968357734e0,
]
_AS241_NEAR_DEN = [
    1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2,
    1.48103976427480074590e-1, 6.89767334985100004550e-1, 1.67638483018380384940e0,
    2.05319162663775882187e0, 1.0,
]
_AS241_FAR_NUM = [
    2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3,
    2.65321895265761230930e-2, 2.96560571828504891230e-1, 1.78482653991729133580e0,
    5.46378491116411436990e0, 6.65790464350110377720e0,
]
_AS241_FAR_DEN = [
    2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5,
    7.86869131145613259100e-4, 1.48753612908506148525e-2, 1.36929880922735805310e-1,
    5.99832206555887937690e-1, 1.0,
]


def _horner(coefs, r: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * r + F.lit(c)
    return acc


def normal_quantile(p) -> Column:
    """Phi^-1(p) for 0 < p < 1; -inf at 0, +inf at 1, null outside [0, 1]."""
    p = F.col(p) if isinstance(p, str) else p

    def tails(p, r):
        q = p - F.lit(0.5)
        r_c = F.lit(0.180625) - q * q
        central = q * _horner(_AS241_CENTRAL_NUM, r_c) / _horner(_AS241_CENTRAL_DEN, r_c)
        near = _horner(_AS241_NEAR_NUM, r - F.lit(1.6)) / _horner(_AS241_NEAR_DEN, r - F.lit(1.6))
        far = _horner(_AS241_FAR_NUM, r - F.lit(5.0)) / _horner(_AS241_FAR_DEN, r - F.lit(5.0))
        tail = F.when(r <= F.lit(5.0), near).otherwise(far)
        signed_tail = F.when(q < 0, -tail).otherwise(tail)
        return (
            F.when(p.isNull() | F.isnan(p) | (p < 0) | (p > 1), F.lit(None).cast("double"))
            .when(p == 0, F.lit(float("-inf")))
            .when(p == 1, F.lit(float("inf")))
            .when(F.abs(q) <= F.lit(0.425), central)
            .otherwise(signed_tail)
        )

    def with_r(p):
        return let(F.sqrt(-F.log(F.least(p, F.lit(1.0) - p))), lambda r: tails(p, r))

    return let(p, with_r)


def abs_z_from_p(p) -> Column:
    """|Phi^-1(P / 2)|: the absolute Z implied by a two-sided P value.

    P = 0 gives +inf and P = 1 gives 0; P null, negative or above 2 gives null."""
    p = F.col(p) if isinstance(p, str) else p
    return F.abs(normal_quantile(p / F.lit(2.0)))


def with_abs_z_from_p(df: DataFrame, p: Column, out: str) -> DataFrame:
    """``df`` with ``out`` = abs_z_from_p(p)."""
    return df.withColumn(out, abs_z_from_p(p))

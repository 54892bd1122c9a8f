"""Statistics jobs over the whole sf0.01 tables against independent computations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from heliofeat.plans import impressions, profiles, readings


def upper_gamma_regularized(s: float, x: float) -> float:
    """Q(s, x) = Gamma(s, x) / Gamma(s), by series below s + 1 and continued fraction above."""
    if x <= 0:
        return 1.0
    if x < s + 1:
        term = total = 1.0 / s
        k = s
        while abs(term) > 1e-16 * abs(total):
            k += 1
            term *= x / k
            total += term
        return 1.0 - total * math.exp(-x + s * math.log(x) - math.lgamma(s))
    b, c, d = x + 1 - s, 1 / 1e-300, 1 / (x + 1 - s)
    h = d
    for i in range(1, 10000):
        an = -i * (i - s)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-x + s * math.log(x) - math.lgamma(s)) * h


def chi_square(pairs: list[tuple[float, float]]) -> tuple[float, int, float]:
    cells = Counter(pairs)
    rows = Counter(v for v, _ in pairs)
    cols = Counter(y for _, y in pairs)
    n = len(pairs)
    stat = sum((cells.get((v, y), 0) - rows[v] * cols[y] / n) ** 2 / (rows[v] * cols[y] / n) for v in rows for y in cols)
    dof = (len(rows) - 1) * (len(cols) - 1)
    return stat, dof, upper_gamma_regularized(dof / 2, stat / 2)


def test_click_chi_square(spark, sf001):
    got = {r.feature: r for r in impressions.click_chi_square(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/ad_impressions.parquet").filter("mobile IS NOT NULL").collect()
    for name in ("hour", "mobile"):
        stat, dof, p = chi_square([(float(getattr(r, name)), r.clicked) for r in rows])
        assert abs(got[name].statistic - stat) < 1e-6 * max(1.0, stat)
        assert got[name].dof == dof
        assert abs(got[name].p_value - p) < 1e-9


def test_tertile_chi_square_within_one_percent_of_exact_edges(spark, sf001):
    got = readings.temperature_bins_vs_halfday(spark, sf001).first()
    rows = spark.read.parquet(f"{sf001}/readings.parquet").select("temperature", "time").collect()
    temps = sorted(r.temperature for r in rows if r.temperature is not None and not math.isnan(r.temperature))
    n = len(temps)
    q1, q2 = temps[math.ceil(n / 3) - 1], temps[math.ceil(2 * n / 3) - 1]
    pairs = []
    for r in rows:
        t = r.temperature
        flag = (r.time or "").strip().upper()
        if t is None or math.isnan(t) or flag not in ("AM", "PM"):
            continue
        pairs.append((0.0 if t < q1 else 1.0 if t < q2 else 2.0, 1.0 if flag == "PM" else 0.0))
    stat, dof, _ = chi_square(pairs)
    assert abs(got.statistic - stat) <= 0.01 * stat and got.dof == dof == 2


def test_profile_pca_against_numpy(spark, sf001):
    got = {r.profile_id: (r.pc1, r.pc2, r.pc3) for r in profiles.profile_pca(spark, sf001).collect()}
    rows = profiles.complete_profiles(spark, sf001).collect()
    x = np.array([r.hourly_wh for r in rows])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:3]
    comps = []
    for j in order:
        v = vecs[:, j]
        comps.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    proj = x @ np.array(comps).T
    for r, p in zip(rows, proj):
        assert np.allclose(got[r.profile_id], p, rtol=1e-6, atol=1e-6)

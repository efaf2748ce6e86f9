"""Plain pandas / NumPy versions of the rules, used as independent checks."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def iso_day(s):
    if s is None:
        return None
    m = ISO.match(s.strip())
    if not m:
        return None
    try:
        return pd.Timestamp(m.group(1) + " " + m.group(2)).date()
    except ValueError:
        return None


def even_odd_contains(px, py, rings, tol=1e-6):
    """Closed containment of a point in one polygon (rings, ring 0 shell)."""
    def on_ring(r):
        for (x1, y1), (x2, y2) in zip(r, r[1:] + r[:1]):
            dx, dy = x2 - x1, y2 - y1
            l2 = dx * dx + dy * dy
            t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / l2))
            if math.hypot(px - (x1 + t * dx), py - (y1 + t * dy)) <= tol:
                return True
        return False

    def odd(r):
        c = 0
        for (x1, y1), (x2, y2) in zip(r, r[1:] + r[:1]):
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                c += 1
        return c % 2 == 1

    shell = rings[0]
    if not (odd(shell) or on_ring(shell)):
        return False
    for h in rings[1:]:
        if odd(h) and not on_ring(h):
            return False
    return True


def vincenty_m(lat1, lon1, lat2, lon2):
    """Vincenty's inverse formula on WGS84 (metres)."""
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    if lat1 == lat2 and lon1 == lon2:
        return 0.0
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sU1, cU1, sU2, cU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.sqrt((cU2 * sl) ** 2 + (cU1 * sU2 - sU1 * cU2 * cl) ** 2)
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = math.atan2(ss, cs)
        sa = cU1 * cU2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * sU1 * sU2 / c2a if c2a else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * f * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm ** 2)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm ** 2) - B / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
    return b * A * (sig - ds)


def dbscan(points: np.ndarray, weights: np.ndarray, eps: float, min_samples: int):
    """Brute-force weighted DBSCAN: (is_core, label index or -1)."""
    n = len(points)
    d2 = ((points[:, None, :] - points[None, :, :]) ** 2).sum(-1)
    near = np.sqrt(d2) <= eps
    counts = (near * weights[None, :]).sum(1)
    core = counts >= min_samples
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(n):
        if core[i]:
            for j in np.nonzero(near[i] & core)[0]:
                ri, rj = find(i), find(j)
                if ri != rj:
                    parent[ri] = rj
    order = np.lexsort((points[:, 1], points[:, 0]))
    rank = np.empty(n, dtype=int)
    rank[order] = np.arange(n)
    label = {}
    for i in range(n):
        if core[i]:
            r = find(i)
            label[r] = min(label.get(r, n), rank[i])
    out = np.full(n, -1)
    for i in range(n):
        if core[i]:
            out[i] = label[find(i)]
        else:
            cand = [label[find(j)] for j in np.nonzero(near[i] & core)[0]]
            out[i] = min(cand) if cand else -1
    return core, out, order

"""Plain sequential models of the rules, used as the truth in tests."""

from __future__ import annotations

import math


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def gap_rule(rows, gap=2700, start=None):
    """rows: (order, name, dt) in any order. Returns {order: (hw_before, kept)}.

    Rows sharing an order value are copies; only the first is judged.
    """
    hw = dict(start or {})
    out = {}
    for order, name, dt in sorted(rows, key=lambda r: r[0]):
        if order in out:
            continue
        before = hw.get(name)
        if _missing(dt):
            out[order] = (before, False)
            continue
        keep = before is None or dt - before >= gap
        if keep:
            hw[name] = dt
        out[order] = (before, keep)
    return out


def outcome(dt, hw, kept, gap=2700):
    if _missing(dt):
        return "rejected"
    if kept:
        return "kept"
    d = dt - hw
    if d < 0:
        return "late"
    if d == 0:
        return "duplicate"
    return "too_soon"

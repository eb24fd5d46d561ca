"""Brute-force, single-machine statements of the document rules, for tests.

Written with the standard library only (``json``, ``float``,
``datetime``), independently of the Spark expressions, so that the Spark
jobs can be compared with them on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

PARAMS = [
    "dd_10",
    "ff_10m_10",
    "fx_10m_10",
    "p_nap_msl_10",
    "tn_10cm_past_6h_10",
    "t_dryb_10",
    "tn_dryb_10",
    "tx_dryb_10",
]

_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$")


def load(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def path(doc, *keys):
    for k in keys:
        if not isinstance(doc, dict) or k not in doc:
            return None
        doc = doc[k]
    return doc


def as_float(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def as_instant(v):
    if not isinstance(v, str) or not _ISO.match(v):
        return None
    s = v[:10] + "T" + v[11:]
    if s[-1] in "zZ":
        s = s[:-1] + "+00:00"
    try:
        t = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def first_number(values):
    if not isinstance(values, list) or not values:
        return None
    v = values[0]
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def check(status, body):
    """(reason or None, parsed document or None)."""
    if status >= 300:
        return "http_status", None
    doc = load(body)
    if doc is None:
        return "malformed_json", None
    t = path(doc, "domain", "axes", "t", "values")
    arrays = {p: path(doc, "ranges", p, "values") for p in PARAMS}
    if not isinstance(t, list) or any(not isinstance(a, list) for a in arrays.values()):
        return "missing_field", doc
    if any(len(a) != len(t) for a in arrays.values()):
        return "length_mismatch", doc
    if any(as_float(v) is None for a in arrays.values() for v in a):
        return "bad_value", doc
    if any(as_instant(v) is None for v in t):
        return "bad_timestamp", doc
    x = first_number(path(doc, "domain", "axes", "x", "values"))
    y = first_number(path(doc, "domain", "axes", "y", "values"))
    if x is None or y is None:
        return "bad_location", doc
    if not isinstance(doc.get("inspiregloss:Identifier"), str):
        return "missing_identifier", doc
    return None, doc


def same_float(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))

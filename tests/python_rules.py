"""Plain-Python statements of the payload rules, used as brute-force checks."""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re

FIELDS = ("id", "user", "text", "platform")
MIN_MS, MAX_MS = 946_684_800_000, 4_102_444_800_000
CREATED = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def load_object(value: bytes | None, single_quotes: bool = True):
    """The payload as a dict, or None when it is not one JSON object."""
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace")
    try:
        doc = json.loads(text, parse_constant=_reject)
    except Exception:
        if not single_quotes or "'" not in text:
            return None
        try:
            doc = ast.literal_eval(text)
        except Exception:
            return None
    return doc if isinstance(doc, dict) else None


def _reject(name):
    raise ValueError(name)


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_post(value: bytes | None):
    doc = load_object(value)
    if doc is None:
        return (None, None, None, None, None)
    ts = doc.get("timestamp")
    number = float(ts) if isinstance(ts, (int, float)) and not isinstance(ts, bool) else None
    return tuple(as_text(doc.get(k)) for k in FIELDS) + (number,)


def event_time(value: bytes | None):
    """(event time in epoch ms, source) by the first rule that applies."""
    doc = load_object(value)
    if doc is None:
        return None, None
    ts = doc.get("timestamp")
    if isinstance(ts, (int, float)) and not isinstance(ts, bool) and math.isfinite(ts):
        ms = round(ts * 1000)
        if MIN_MS <= ms < MAX_MS:
            return ms, "seconds"
    if isinstance(ts, str) and ts.isascii() and ts.isdigit():
        ms = int(ts)
        if MIN_MS <= ms < MAX_MS:
            return ms, "millis"
    created = doc.get("created_at")
    if isinstance(created, str) and CREATED.fullmatch(created):
        try:
            moment = dt.datetime.strptime(created, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            moment = None
        if moment is not None:
            ms = int(moment.timestamp()) * 1000
            if MIN_MS <= ms < MAX_MS:
                return ms, "created_at"
    return None, None


def subscription_problem(data: bytes | None):
    doc = load_object(data, single_quotes=False)
    if doc is None:
        return "not_an_object"
    if not isinstance(doc.get("id"), str) or doc["id"] == "":
        return "id"
    for key in ("text", "user"):
        if not isinstance(doc.get(key), str):
            return key
    created = doc.get("created_at")
    ok = isinstance(created, str) and CREATED.fullmatch(created)
    if ok:
        try:
            dt.datetime.strptime(created, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ok = False
    if not ok:
        return "created_at"
    if not isinstance(doc.get("lang"), str):
        return "lang"
    return None


def feed_line(value: bytes | None):
    """(label, score, user, preview, line) of one scored-topic message."""
    doc = load_object(value) or {}
    raw = doc.get("sentiment_score")
    ok = isinstance(raw, (int, float)) and not isinstance(raw, bool) and not math.isnan(raw)
    score = float(raw) if ok else 0.0
    user = as_text(doc.get("user"))
    user = "unknown" if user is None else user
    text = as_text(doc.get("text"))
    text = "" if text is None else text
    label = "positive" if score > 0.05 else "negative" if score < -0.05 else "neutral"
    preview = text if len(text) <= 50 else text[:50] + "..."
    line = f"{label:<8} | Score: {score:7.4f} | User: {user:<15} | {preview}"
    return label, score, user, preview, line

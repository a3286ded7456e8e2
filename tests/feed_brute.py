"""A plain-Python reading of feed lines: envelopes, first sightings, words and recent pushes."""

import datetime as dt
import json
import re


def repo_rows(lines, tracked=None):
    """(line_id, pos, poll_at, key, repo dict) for every element of a valid envelope."""
    out = []
    for r in lines:
        try:
            obj = json.loads(r["value"])
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict) or not obj:
            continue
        key = next(iter(obj))
        arr = obj[key]
        if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
            continue
        if tracked is not None and key not in tracked:
            continue
        for pos, e in enumerate(arr):
            out.append((r["line_id"], pos, r["poll_at"], key, e))
    return out


def stars(e):
    s = e.get("stargazers_count")
    if isinstance(s, bool):
        return None
    if isinstance(s, int):
        return s
    if isinstance(s, str) and re.fullmatch(r"[0-9]+", s):
        return int(s)
    return None


def pushed(e):
    p = e.get("pushed_at")
    if not isinstance(p, str) or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", p):
        return None
    return dt.datetime.fromisoformat(p.replace("Z", "+00:00"))


def words(text):
    return [] if text is None else re.sub("[^a-zA-Z ]", "", text).split()


def first_sightings(rows):
    first = {}
    for line_id, pos, poll_at, key, e in sorted(rows, key=lambda t: (t[0], t[1])):
        name = e.get("full_name")
        if name is not None and name not in first:
            first[name] = (line_id, pos, poll_at, key, e)
    return first


def batch_end(ts):
    secs = int(ts.timestamp())
    return dt.datetime.fromtimestamp(secs - secs % 60 + 60, dt.timezone.utc).replace(tzinfo=None)

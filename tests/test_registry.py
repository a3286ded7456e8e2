"""The registry against a plain-Python reading of its four sources, and merges in any order."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from repopulse.plans import registry
from tests import feed_brute as fb


def _utc(t):
    return t if t is None or t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _sightings(folder):
    """(name, (time, source's rank, row id, position), source, language, pushed_at, stars, description)."""
    read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in read("observations"):
        yield (r["full_name"], (_utc(r["observed_at"]), 3, r["seq"], 0), "observations", r["language"], _utc(r["pushed_at"]),
               r["stargazers_count"], r["description"])
    for rank, source in ((2, "poll_lines"), (1, "feed_lines")):
        for line_id, pos, poll_at, key, e in fb.repo_rows(read(source)):
            yield (e.get("full_name"), (_utc(poll_at), rank, line_id, pos), source, key, _utc(fb.pushed(e)), fb.stars(e), e.get("description"))
    names = {r["search_token"]: r["name"] for r in read("language_catalog")}
    for r in read("search_pages"):
        if r["http_status"] == 200 and r["items"] is not None:
            for pos, e in enumerate(r["items"]):
                yield (e["full_name"], (_utc(r["fetched_at"]), 0, r["page_id"], pos), "search_pages", names.get(r["language"], r["language"]),
                       _utc(fb.pushed(e)), e["stargazers_count"], e["description"])


def _rows(df):
    return {r.full_name: (r.first_seen_at, r.last_seen_at, tuple(r.sources), r.language, r.pushed_at, r.stargazers_count, r.description)
            for r in df.collect()}


def test_registry_matches_plain_python(spark, odd_dir, scratch):
    want = {}
    for name, place, source, *values in _sightings(odd_dir):
        if name is not None:
            want.setdefault(name, []).append((place, source, values))
    expected = {}
    for name, rows in want.items():
        rows.sort(key=lambda r: r[0])
        latest = [next((values[i] for _, _, values in reversed(rows) if values[i] is not None), None) for i in range(4)]
        expected[name] = (rows[0][0][0], rows[-1][0][0], tuple(sorted({source for _, source, _ in rows})), *latest)
    got = _rows(registry.repository_registry(spark, odd_dir, f"{scratch}/r"))
    assert got.keys() == expected.keys()
    assert {k: (got[k], expected[k]) for k in got if got[k] != expected[k]} == {}
    sources = {r.source for r in spark.read.parquet(f"{scratch}/r/rejects").select("source").distinct().collect()}
    assert "feed_lines" in sources and "search_pages" in sources


def test_merges_in_any_order_and_again(spark, scratch):
    # Made-up sightings: (name, second, row id, language, stars).
    make = lambda rows: spark.createDataFrame(rows, "full_name string, s long, id long, language string, stargazers_count long").select(
        "full_name", F.timestamp_seconds("s").alias("observed_at"), "id", "language", "stargazers_count",
        F.lit(None).cast("timestamp").alias("pushed_at"), F.lit(None).cast("string").alias("description"))
    early = registry.sightings_of(make([("x/a", 10, 1, "Go", 5), ("x/b", 10, 2, "Go", None), (None, 1, 3, "Go", 1)]), "feed_lines", "id")
    late = registry.sightings_of(make([("x/a", 20, 1, "Java", None), ("x/c", 5, 2, "Go", 7)]), "observations", "id")
    tie = registry.sightings_of(make([("x/a", 20, 9, "Perl", 6)]), "search_pages", "id")
    for folder, order in (("one", [early, late, tie]), ("two", [tie, late, early, late, tie])):
        for rows in order:
            registry.merge_sightings(rows, f"{scratch}/{folder}", parts=4)
    one, two = (_rows(registry.read_registry(spark, f"{scratch}/{x}")) for x in ("one", "two"))
    assert one == two and one.keys() == {"x/a", "x/b", "x/c"}
    assert one["x/a"][2:6] == (("feed_lines", "observations", "search_pages"), "Java", None, 6)

"""Totals and rankings are right after every micro-batch, also when late lines hold earlier sightings."""

import json
from collections import Counter

import pandas as pd

from repopulse.schemas import FEED_LINE_SCHEMA
from repopulse.streaming.live_totals import LiveTotals, first_sighting_changes
from tests import feed_brute as fb


def _land(spark, folder, lines):
    rows = spark.createDataFrame([(i, value) for i, value in lines], "line_id long, value string").selectExpr(
        "line_id", "timestamp'2026-03-02 00:00:00' AS poll_at", "timestamp'2026-03-02 00:00:01' AS received_at", "value")
    rows.select(*FEED_LINE_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(folder)


def _want(lines, languages):
    rows = fb.repo_rows([{"line_id": i, "value": v, "poll_at": None} for i, v in lines], languages)
    first = fb.first_sightings(rows).values()
    totals = {x: (sum(r[3] == x for r in first), sum(fb.stars(r[4]) or 0 for r in first if r[3] == x),
                  sum(fb.stars(r[4]) is not None for r in first if r[3] == x)) for x in languages}
    counts = Counter((r[3], w) for r in first for w in fb.words(r[4].get("description")))
    top = {}
    for language in languages:
        ranked = sorted((-n, w) for (x, w), n in counts.items() if x == language)[:2]
        top.update({(language, rank): (w, -n) for rank, (n, w) in enumerate(ranked, 1)})
    return totals, top


def test_figures_after_every_micro_batch(spark, scratch):
    # Made-up repositories. Line 1 comes last but one and moves x/a from Java to Go.
    repo = lambda name, stars, text: {"full_name": name, "stargazers_count": stars, "description": text}
    batches = [
        [(5, json.dumps({"Java": [repo("x/a", 9007199254740993, "fast web"), repo("x/b", None, None)]}))],
        [(6, json.dumps({"Go": [repo("x/a", 4, "other"), repo("x/c", 2, "web web tool")]})), (7, '{"Go": [')],
        [(1, json.dumps({"Go": [repo("x/a", 3, "slow web"), repo(None, 8, "nameless")]}))],
        [(8, json.dumps({"Ruby": [repo("x/d", 1, "gem")], "Go": []}))],
        [(6, json.dumps({"Go": [repo("x/a", 4, "other"), repo("x/c", 2, "web web tool")]}))],
    ]
    languages, seen, read = ["Go", "Java", "Python"], {}, []

    def keep(totals, ranking, batch_id):
        seen[len(seen)] = ({r.language: (r.repos, r.star_sum, r.n) for r in totals.collect()},
                           {(r.language, r.rank): (r.word, r.n) for r in ranking.collect()})

    for lines in batches:
        _land(spark, f"{scratch}/feed", lines)
        read += lines
        before = len(seen)
        # A new object each time: everything that counts lies in the work folder.
        LiveTotals(spark, f"{scratch}/work", languages, k=2, on_update=keep, compact_every=2).run(f"{scratch}/feed")
        assert len(seen) == before + 1
        assert seen[before] == _want(read, languages)


class _State:
    """Stands in for the state that Spark keeps for one repository."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_a_repository_travels_as_one_column():
    # Made-up sightings of one repository; numbers order by value, not as text.
    row = lambda line, pos: json.dumps({"line_id": line, "pos": pos, "language": "Go", "stars": 9007199254740993})
    state = _State()

    def changes(*frames):
        out = first_sighting_changes(("x/a",), iter([pd.DataFrame({"row": f}) for f in frames]), state)
        return [tuple(r) for frame in out for r in frame.itertuples(index=False)]

    assert changes([row(10, 2), row(10, 1)], [row(11, 0)]) == [(row(10, 1), 1)]
    assert changes([row(10, 1)], [row(100, 0)]) == []
    assert changes([row(9, 5)]) == [(row(9, 5), 1), (row(10, 1), -1)]

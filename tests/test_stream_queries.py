"""Registered streaming queries against a plain-Python reading of the same feed lines."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq

from repopulse.sources.tables import language_catalog, tracked_languages
from repopulse.streaming import feed_report, live_totals
from tests import feed_brute as fb


def _setup(spark, d):
    lines = pq.read_table(f"{d}/feed_lines.parquet").to_pylist()
    langs = tracked_languages(language_catalog(spark, d))
    return lines, langs


def test_stream_counts_means_and_words(spark, odd_dir):
    lines, langs = _setup(spark, odd_dir)
    first = fb.first_sightings(fb.repo_rows(lines, set(langs)))
    totals = Counter(v[3] for v in first.values())
    got = {r.language: r.total for r in live_totals.stream_repo_totals(spark, odd_dir).collect()}
    assert got == {x: totals.get(x, 0) for x in langs}

    means = {r.language: r for r in live_totals.stream_star_means(spark, odd_dir).collect()}
    for x in langs:
        s = [fb.stars(v[4]) for v in first.values() if v[3] == x and fb.stars(v[4]) is not None]
        assert (means[x].star_sum, means[x].n) == (sum(s), len(s))
        assert means[x].mean == (round(sum(s) / len(s), 1) if s else 0.0)

    want = Counter((v[3], w) for v in first.values() for w in fb.words(v[4].get("description")))
    got_words = {(r.language, r.word): r.n for r in live_totals.stream_word_counts(spark, odd_dir).collect()}
    assert got_words == dict(want)

    top = {}
    for (lang, w), n in want.items():
        top.setdefault(lang, []).append((-n, w))
    got_top = {(r.language, r.rank): (r.word, r.n) for r in live_totals.stream_top_words(spark, odd_dir).collect()}
    for lang, items in top.items():
        for rank, (neg, w) in enumerate(sorted(items)[:10], 1):
            assert got_top[(lang, rank)] == (w, -neg)


def test_stream_seen_and_recent_pushes(spark, odd_dir):
    lines, langs = _setup(spark, odd_dir)
    first = fb.first_sightings(fb.repo_rows(lines))
    got = {r.full_name: r for r in feed_report.stream_seen_repositories(spark, odd_dir).collect()}
    assert set(got) == set(first)
    for name, (line_id, pos, poll_at, key, e) in first.items():
        assert (got[name].line_id, got[name].pos, got[name].language, got[name].stargazers_count) == \
            (line_id, pos, key, fb.stars(e))

    per_batch = {}
    for line_id, pos, poll_at, key, e in sorted(fb.repo_rows(lines, set(langs)), key=lambda t: (t[0], t[1])):
        if e.get("full_name") is None:
            continue
        per_batch.setdefault((fb.batch_end(poll_at), e["full_name"]), (key, e))
    want = Counter()
    for (be, _), (key, e) in per_batch.items():
        p = fb.pushed(e)
        if p is not None and int(be.replace(tzinfo=dt.timezone.utc).timestamp()) - int(p.timestamp()) <= 60:
            want[(be, key)] += 1
    got_p = {(r.batch_end, r.language): r.pushes for r in feed_report.stream_recent_pushes(spark, odd_dir).collect()}
    assert got_p == dict(want)


def test_stream_rejects_equal_batch_rejects(spark, odd_dir):
    from repopulse.plans.feed import feed_rejects
    got = sorted(map(tuple, feed_report.stream_feed_rejects(spark, odd_dir).collect()))
    want = sorted(map(tuple, feed_rejects(spark, odd_dir).collect()))
    assert got == want and len(got) > 0

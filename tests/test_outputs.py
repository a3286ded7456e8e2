"""Dashboard views, envelope round trips, collector lines and sketches against plain Python."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq

from repopulse.plans import approx, dashboard, pages, reports, running, sightings
from repopulse.sources.dashboard import parsed_posts


def _valid(body):
    try:
        o = json.loads(body)
    except (ValueError, TypeError):
        return None
    keys = ["LanguageName", "countrepository", "countoneminutepush", "AverageStar", "Toptenwords"]
    if not isinstance(o, dict) or any(not isinstance(o.get(k), list) for k in keys):
        return None
    n = len(o["LanguageName"])
    if any(len(o[k]) != n for k in keys) or len(set(o["LanguageName"])) != n:
        return None
    for lst in o["Toptenwords"]:
        if not isinstance(lst, list) or not all(
                isinstance(p, list) and len(p) == 2 and isinstance(p[0], str) and isinstance(p[1], int)
                and not isinstance(p[1], bool) for p in lst):
            return None
    return o


def _posts(d):
    return [p for p in pq.read_table(f"{d}/dashboard_posts.parquet").to_pylist() if _valid(p["body"])]


def test_latest_snapshot_and_totals(spark, odd_dir):
    posts = _posts(odd_dir)
    best = max(posts, key=lambda p: (p["received_at"], p["post_id"]))
    o = _valid(best["body"])
    got = {r.language: r for r in dashboard.latest_snapshot(spark, odd_dir).collect()}
    assert set(got) == set(o["LanguageName"])
    for i, lang in enumerate(o["LanguageName"]):
        assert got[lang].post_id == best["post_id"]
        assert got[lang].countrepository == o["countrepository"][i]
        assert [(w.word, w.n) for w in got[lang].words] == [tuple(p) for p in o["Toptenwords"][i]]
    totals = {r.language: r for r in dashboard.dashboard_totals(spark, odd_dir).collect()}
    for lang in ("Python", "Java", "Go"):
        want = o["countoneminutepush"][o["LanguageName"].index(lang)] if lang in o["LanguageName"] else 0
        assert totals[lang].countoneminutepush == want


def test_push_series_has_one_point_per_valid_post(spark, odd_dir):
    posts = _posts(odd_dir)
    got = {r.post_id: r for r in dashboard.dashboard_push_series(spark, odd_dir).collect()}
    assert set(got) == {p["post_id"] for p in posts}
    for p in posts:
        o = _valid(p["body"])
        for lang in ("Python", "Java", "Go"):
            want = o["countoneminutepush"][o["LanguageName"].index(lang)] if lang in o["LanguageName"] else 0
            assert got[p["post_id"]][lang] == want


def test_envelopes_parse_back_to_their_rows(spark, odd_dir):
    obs = {r["seq"]: r for r in pq.read_table(f"{odd_dir}/observations.parquet").to_pylist()}
    groups = {}
    for s, o in sorted(obs.items()):
        groups.setdefault((o["observed_at"].replace(tzinfo=None), o["language"]), []).append(o["full_name"])
    got = reports.encode_envelopes(spark, odd_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        env = json.loads(r.value)
        assert list(env) == [r.language]
        assert [x["full_name"] for x in env[r.language]] == groups[(r.observed_at, r.language)]
        assert all(set(x) == {"full_name", "pushed_at", "stargazers_count", "description"} for x in env[r.language])


def test_collector_lines_match_a_plain_seen_list(spark, odd_dir):
    tables = {n: pq.read_table(f"{odd_dir}/{n}.parquet").to_pylist() for n in ("search_pages", "language_catalog")}
    names = {c["search_token"]: c["name"] for c in tables["language_catalog"] if c["tracked"]}
    seen, want = set(), {}
    for p in sorted(tables["search_pages"], key=lambda p: p["page_id"]):
        if p["http_status"] != 200 or p["items"] is None or p["language"] not in names:
            continue
        keep = []
        for it in p["items"]:
            if it["full_name"] not in seen:
                seen.add(it["full_name"])
                keep.append({k: it[k] for k in ("full_name", "pushed_at", "stargazers_count", "description")})
        want[p["page_id"]] = {names[p["language"]]: keep}
    got = {r.page_id: json.loads(r.value) for r in pages.collector_envelopes(spark, odd_dir).collect()}
    assert got == want


def test_approximate_figures_stay_in_bounds(spark, odd_dir):
    names = {}
    for o in pq.read_table(f"{odd_dir}/observations.parquet").to_pylist():
        names.setdefault(o["language"], set()).add(o["full_name"])
    exact = {k: len(v) for k, v in names.items()}
    for r in approx.approx_distinct_repos(spark, odd_dir).collect():
        assert abs(r.estimate - exact[r.language]) <= 0.02 * exact[r.language]
    counts = {}
    for r in running.running_word_counts(spark, odd_dir).collect():
        counts.setdefault(r.language, {})[r.word] = r.n
    for r in approx.approx_top_words(spark, odd_dir).collect():
        total = sum(counts[r.language].values())
        assert abs(r.estimate - counts[r.language][r.word]) <= 0.001 * total


def test_description_tokens_match_python(spark, odd_dir):
    rows = {r["seq"]: r["description"] for r in pq.read_table(f"{odd_dir}/observations.parquet").to_pylist()}
    for r in sightings.description_tokens(spark, odd_dir).collect():
        cleaned = re.sub("[^a-zA-Z ]", "", rows[r.seq])
        assert r.cleaned == cleaned and list(r.words) == cleaned.split()


def test_dashboard_without_any_valid_post(spark, scratch):
    # Made-up posts for the test: a truncated body, a literal null, and mismatched list lengths.
    rows = [(1, '{"LanguageName": ["Go"'), (2, "null"),
            (3, '{"LanguageName": ["Go", "Java"], "countrepository": [1], "countoneminutepush": [1],'
                ' "AverageStar": [1.0], "Toptenwords": [[]]}')]
    spark.createDataFrame(rows, "post_id long, body string") \
        .selectExpr("post_id", "timestamp'2026-03-02 00:00:00' AS received_at", "body") \
        .write.parquet(f"{scratch}/dashboard_posts.parquet")
    spark.createDataFrame([(1, "Python", "Python", 1, True), (2, "Java", "Java", 2, True), (3, "Go", "Go", 3, True)],
                          "lang_id long, name string, search_token string, poll_order int, tracked boolean") \
        .write.parquet(f"{scratch}/language_catalog.parquet")
    assert dashboard.latest_snapshot(spark, scratch).count() == 0
    totals = {r.language: (r.countrepository, r.countoneminutepush, r.AverageStar)
              for r in dashboard.dashboard_totals(spark, scratch).collect()}
    assert totals == {"Python": (0, 0, 0.0), "Java": (0, 0, 0.0), "Go": (0, 0, 0.0)}
    slots = dashboard.dashboard_word_slots(spark, scratch).collect()
    assert [r.rank for r in slots] == list(range(1, 11)) and all(r.Go is None for r in slots)
    assert dashboard.dashboard_push_series(spark, scratch).count() == 0


def test_feed_ingest_rerun_adds_no_rows(spark, odd_dir, scratch):
    from repopulse.plans import feed
    first = feed.feed_ingest(spark, odd_dir, f"{scratch}/ingest").count()
    again = feed.feed_ingest(spark, odd_dir, f"{scratch}/ingest").count()
    assert first == again > 0
    rejects = spark.read.parquet(f"{scratch}/ingest/rejects").count()
    assert rejects == feed.feed_rejects(spark, odd_dir).count()


def test_envelopes_round_trip_exactly(spark, odd_dir):
    from repopulse.sources.feed import parse_feed
    obs = spark.read.parquet(f"{odd_dir}/observations.parquet").dropDuplicates(["seq"])
    env = reports.envelopes(obs).withColumnRenamed("observed_at", "poll_at").withColumnRenamed("first_seq", "line_id")
    parsed = parse_feed(env.select("line_id", "poll_at", "value"))
    def key(r):
        return tuple(str(x) for x in (r.observed_at, r.language, r.full_name, r.pushed_at,
                                      r.stargazers_count, r.description))
    got = sorted(key(r) for r in parsed.collect())
    want = sorted(key(r) for r in obs.collect())
    assert got == want


def test_snapshot_validity(spark):
    def body(repos="[1]", words='[[["a", 3]]]', end=""):
        return (f'{{"LanguageName": ["Go"], "countrepository": {repos}, "countoneminutepush": [0], '
                f'"AverageStar": [2.5], "Toptenwords": {words}}}{end}')

    # Made-up bodies for the test, each with whether it is valid.
    cases = [(body(), True), (body(repos="[null]"), True), (body(words="[[]]"), True),
             (body(end=" trailing"), False), (body(end="}"), False), (body(repos="[1, 2]"), False),
             (body(repos='"[1]"'), False), (body(words="[[[5, 3]]]"), False), (body(words='[[["a", "3"]]]'), False),
             (body(words='[[["a", 3, 4]]]'), False), (body(words="[null]"), False), (None, False), ("", False)]
    posts = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "post_id long, body string")
    got = parsed_posts(posts.selectExpr("post_id", "timestamp'2026-03-02 00:00:00' AS received_at", "body"))
    rows = {r.post_id: r for r in got.collect()}
    assert [rows[i].valid for i in range(len(cases))] == [valid for _, valid in cases]
    assert rows[0].snap.countrepository == [1] and rows[0].snap.AverageStar == [2.5]
    assert [tuple(w) for w in rows[0].snap.Toptenwords[0]] == [("a", 3)]
    assert rows[1].snap.countrepository == [None]


def test_every_snapshot_is_delivered_once_despite_failures(spark, odd_dir, scratch):
    def receive(batch_end, body):
        with open(f"{scratch}/{batch_end:%H%M}", "a") as file:
            file.write(body)
        if batch_end.minute % 2:
            raise ConnectionError("made-up failure of the receiver")

    bodies = {f"{r.batch_end:%H%M}": r.body for r in reports.snapshot_payload(spark, odd_dir, receive).collect()}
    assert len(bodies) > 1
    assert {path.name: path.read_text() for path in Path(scratch).iterdir()} == bodies

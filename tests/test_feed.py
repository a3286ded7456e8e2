"""Feed-line parsing against a plain-Python reading of the same lines."""

import json
import re

import pyarrow.parquet as pq

from repopulse.plans import feed


def _python_rows(lines):
    rows, rejects = [], set()
    for line_id, poll_at, value in lines:
        try:
            obj = json.loads(value)
        except (ValueError, TypeError):
            rejects.add(line_id)
            continue
        if not isinstance(obj, dict) or not obj:
            rejects.add(line_id)
            continue
        key = next(iter(obj))
        arr = obj[key]
        if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
            rejects.add(line_id)
            continue
        if not arr:
            rows.append((line_id, None, key, None, None))
        for pos, e in enumerate(arr):
            s = e.get("stargazers_count")
            if isinstance(s, bool):
                s = None
            elif isinstance(s, str):
                s = int(s) if re.fullmatch(r"[0-9]+", s) else None
            elif not isinstance(s, int):
                s = None
            rows.append((line_id, pos, key, e.get("full_name"), s))
    return rows, rejects


def test_ingest_and_rejects_match_python(spark, odd_dir):
    lines = pq.read_table(f"{odd_dir}/feed_lines.parquet").to_pylist()
    want_rows, want_rejects = _python_rows([(x["line_id"], x["poll_at"], x["value"]) for x in lines])
    got = feed.feed_ingest(spark, odd_dir).select("line_id", "pos", "language", "full_name",
                                                  "stargazers_count").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want_rows, key=str)
    got_rejects = {r.line_id for r in feed.feed_rejects(spark, odd_dir).collect()}
    assert got_rejects == want_rejects


def test_made_up_dirty_lines(spark):
    # Invented lines for the test: an error body, truncated JSON, quoted and negative stars.
    rows = [(1, '{"Python": [{"full_name": "x/a", "stargazers_count": "7"}, {"full_name": "x/b", "stargazers_count": -3}]}'),
            (2, '{"message": "rate limit"}'), (3, '{"Java": [{"full_name": "x/c"'), (4, ''),
            (5, '{"Go": [], "Ruby": [{"full_name": "x/d"}]}'), (6, '{"Go": [1, 2]}'),
            (7, '{"Java": [{"full_name": "x/e", "stargazers_count": "-3", "pushed_at": "2026-03-02T00:00:00+01:00"}]}')]
    lines = spark.createDataFrame([(i, v) for i, v in rows], "line_id long, value string") \
        .selectExpr("line_id", "timestamp'2026-03-02 00:00:00' AS poll_at", "poll_at AS received_at", "value")
    from repopulse.sources import feed as src
    parsed = {(r.line_id, r.pos): r for r in src.parse_feed(lines).collect()}
    assert parsed[(1, 0)].stargazers_count == 7 and parsed[(1, 1)].stargazers_count == -3
    assert parsed[(5, None)].language == "Go" and parsed[(5, None)].full_name is None
    assert parsed[(7, 0)].stargazers_count is None
    assert str(parsed[(7, 0)].pushed_at) == "2026-03-01 23:00:00"
    assert {r.line_id for r in src.feed_rejects(lines).collect()} == {2, 3, 4, 6}


def test_repeated_keys_and_quoted_lists(spark):
    # Invented lines for the test. Python's reader keeps the last value of a repeated key too.
    texts = ['{"Python": [{"full_name": "a", "full_name": "b"}]}', '{"Python": [{"full_name": "a"}], "x": {"y": 1, "y": 2}}',
             '{"Python": [{"full_name": "a"}], "Python": [{"full_name": "c"}]}', '{"Python": [{"full_name": "a"}], "Python": 7}',
             '{"Python": 7, "Python": [{"full_name": "d"}]}', '{"Python": "[{}]"}', '{"Python": ["{}"]}', '{"Python": [null]}',
             '{"Py\\"thon" : [{}], "m": "x"}', '[{"Python": [{}]}]', '{}', '{"Python": [{}, 3]}', '{"Python": [[{}]]}',
             '{"Python": [{}]} x', '{"Python": {"full_name": "a"}}', '{"Python": null}', " ", '{"Go": []}']
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id long, value string") \
        .selectExpr("line_id", "timestamp'2026-03-02 00:00:00' AS poll_at", "value")
    from repopulse.sources import feed as src
    rows, rejects = _python_rows([(i, None, text) for i, text in enumerate(texts)])
    got = src.parse_feed(lines).select("line_id", "pos", "language", "full_name", "stargazers_count").collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)
    assert {r.line_id for r in src.feed_rejects(lines).collect()} == rejects


def test_posts_may_repeat_keys(spark):
    # Invented posts for the test.
    rest = '"countrepository": [1], "countoneminutepush": [0], "AverageStar": [1.5], "Toptenwords": [[["w", 2]]]}'
    bodies = ['{"LanguageName": ["Go"], "LanguageName": ["Java"], ' + rest, '{"LanguageName": ["Go"], "x": {"y": 1, "y": 2}, ' + rest,
              '{"LanguageName": "[1]", ' + rest, '[{"LanguageName": ["Go"], ' + rest + "]", '{"LanguageName": ["Go"]}']
    posts = spark.createDataFrame(list(enumerate(bodies)), "post_id long, body string") \
        .selectExpr("post_id", "timestamp'2026-03-02 00:00:00' AS received_at", "body")
    from repopulse.sources.dashboard import parsed_posts
    got = {r.post_id: r.snap.LanguageName for r in parsed_posts(posts).where("valid").collect()}
    assert got == {0: ["Java"], 1: ["Go"]}

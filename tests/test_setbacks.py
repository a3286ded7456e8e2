"""Setbacks of the dashboard against a plain reading of the posts in order."""

import json

from repopulse.plans.dashboard import dashboard_setbacks


def test_setbacks_follow_the_posts(spark, scratch):
    # Made-up posts: (second of arrival, id, repositories by language); None is a body that isn't valid.
    posts = [(1, 1, {"Go": 5, "Java": 2}), (2, 2, {"Go": 3}), (2, 3, {"Go": 4, "Java": None}), (3, 4, None), (4, 5, {"Go": 5, "Java": 3}),
             (5, 6, {"Go": 4, "Java": 3}), (6, 7, {"Go": 9, "Java": 1}), (7, 8, {"Java": 2})]
    rows = []
    for second, post_id, counts in posts:
        names = list(counts or {})
        body = {"LanguageName": names, "countrepository": [counts[x] for x in names] if counts else [1], "countoneminutepush": [0] * len(names),
                "AverageStar": [0.0] * len(names), "Toptenwords": [[] for _ in names]}
        rows.append((post_id, second, json.dumps(body)))
    (spark.createDataFrame(rows, "post_id long, s long, body string").selectExpr("post_id", "timestamp_seconds(s) AS received_at", "body")
     .write.parquet(f"{scratch}/dashboard_posts.parquet"))
    (spark.createDataFrame([("Go", True, 1), ("Java", True, 2), ("Perl", False, None)], "name string, tracked boolean, poll_order int")
     .write.parquet(f"{scratch}/language_catalog.parquet"))
    second = lambda t: None if t is None else int(t.timestamp()) if t.tzinfo else (t - t.__class__(1970, 1, 1)).seconds
    got = {(r.language, r.post_id, second(r.started_at), second(r.ended_at), r.highest_before, r.lowest, r.posts)
           for r in dashboard_setbacks(spark, scratch).collect()}
    assert got == {("Go", 2, 2, 4, 5, 3, 2), ("Go", 6, 5, 6, 5, 4, 1), ("Go", 8, 7, None, 9, 0, 1),
                   ("Java", 2, 2, 4, 2, 0, 2), ("Java", 7, 6, None, 3, 1, 2)}

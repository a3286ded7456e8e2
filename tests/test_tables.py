"""Keyed tables merged batch by batch, reports and payloads over the hand-worked scenario."""

import glob
import json

from pyspark.sql import functions as F

from repopulse.functions.time import batch_end
from repopulse.operators.merge import merge_earliest, merge_latest, read_latest
from repopulse.plans import history, reports, tables
from tests.golden import ROWS, land


def _obs(spark, scratch):
    return spark.read.parquet(f"{land(spark, scratch)}/observations.parquet")


def test_seen_table_ignores_merge_order_and_repeats(spark, scratch):
    obs = tables.seen_batch(_obs(spark, scratch))
    b1, b2 = obs.where(F.col("first_seq") <= 5), obs.where(F.col("first_seq") > 5)
    p1 = merge_earliest(spark, f"{scratch}/a", b1, ["full_name"], ["first_seq"])
    p1 = merge_earliest(spark, f"{scratch}/a", b2, ["full_name"], ["first_seq"])
    p2 = merge_earliest(spark, f"{scratch}/b", b2, ["full_name"], ["first_seq"])
    p2 = merge_earliest(spark, f"{scratch}/b", b1, ["full_name"], ["first_seq"])
    p2 = merge_earliest(spark, f"{scratch}/b", b1, ["full_name"], ["first_seq"])
    a = sorted(map(str, spark.read.parquet(p1).collect()))
    b = sorted(map(str, spark.read.parquet(p2).collect()))
    assert a == b and len(a) == 7
    one = {r.full_name: r for r in spark.read.parquet(p1).collect()}["a/one"]
    assert (one.first_seq, one.language, one.stargazers_count) == (1, "Python", 1)


def test_small_merge_leaves_most_files(spark, scratch):
    rows = spark.range(500).selectExpr("concat('x/', id) AS full_name", "id + 100 AS first_seq")
    files = lambda: set(glob.glob(f"{scratch}/seen/part=*/*.parquet"))
    merge_earliest(spark, f"{scratch}/seen", rows, ["full_name"], ["first_seq"], parts=16)
    before = files()
    # Made-up rows: one is earlier than the stored one, one later, one new.
    few = spark.createDataFrame([("x/7", 3), ("x/8", 900), ("y/1", 5)], "full_name string, first_seq long")
    for _ in range(2):
        merge_earliest(spark, f"{scratch}/seen", few, ["full_name"], ["first_seq"], parts=16)
        after = files()
        assert len(before - after) <= 2 and len(after) == len(before)
    merge_earliest(spark, f"{scratch}/seen", few, ["full_name"], ["first_seq"], parts=16)
    assert files() == after
    got = {r.full_name: r.first_seq for r in spark.read.parquet(f"{scratch}/seen").collect()}
    assert len(got) == 501 and (got["x/7"], got["x/8"], got["y/1"]) == (3, 108, 5)


def test_latest_table_merges_twice_and_out_of_order(spark, scratch):
    obs = _obs(spark, scratch).withColumn("batch_end", batch_end("observed_at"))
    late, early = obs.where(F.col("seq") > 6), obs.where(F.col("seq") <= 6)
    merge_latest(late, f"{scratch}/t")
    merge_latest(early, f"{scratch}/t")
    merge_latest(late, f"{scratch}/t")
    got = {r.full_name: r for r in read_latest(spark, f"{scratch}/t").collect()}
    one = got["a/one"]
    assert (one.first_seq, one.last_seq, one.sightings, one.latest.language, one.latest.stargazers_count) == \
        (1, 7, 3, "Python", 50)


def test_latest_upsert_job_counts_distinct_sightings(spark, scratch):
    d = land(spark, scratch, ROWS + ROWS[:2])
    got = {r.full_name: r for r in tables.repo_latest_upsert(spark, d).collect()}
    assert got["a/one"].sightings == 3 and got["a/two"].sightings == 1


def test_report_lines_text(spark, scratch):
    d = land(spark, scratch)
    lines = [r.line for r in reports.report_lines(spark, d).orderBy("line_no").collect()]
    assert lines[0] == "1648771200:1648771320"
    assert lines[1:4] == ["Python:4:0.8", "Java:1:5.0", "Go:2:3.5"]
    assert lines[4] == "Python:(API,3),(A,1),(C,1),(api,1),(realtime,1),(v,1)"
    assert lines[6] == "Go:(ab,1)"
    coded = [r.line for r in reports.report_lines_coded(spark, d).orderBy("line_no").collect()]
    assert coded[1:4] == ["Python:4:0.7", "Java:1:5.0", "Go:2:3.5"]


def test_snapshot_payload_parses_to_the_coded_rows(spark, scratch):
    d = land(spark, scratch)
    bodies = {r.batch_end: json.loads(r.body) for r in reports.snapshot_payload(spark, d).collect()}
    last = bodies[max(bodies)]
    assert last["LanguageName"] == ["Go", "Java", "Python"]
    assert last["AverageStar"] == [3.5, 5.0, 0.7]
    assert last["Toptenwords"][0] == [["ab", 1]]
    first = bodies[min(bodies)]
    assert first["LanguageName"] == ["Java", "Python"]


def test_results_view_is_registered(spark, scratch):
    d = land(spark, scratch)
    rows = history.results_view(spark, d).collect()
    assert [r.LanguageName for r in rows] == ["Go", "Java", "Python"]
    assert spark.table("results").count() == 3


def test_text_outputs_are_written_in_order(spark, scratch):
    from repopulse.plans import batches
    d = land(spark, scratch)
    log = f"{scratch}/log"
    batches.batch_log(spark, d, log)
    batches.batch_log(spark, d, log)
    appended = [r.value for r in spark.read.text(log).collect()]
    assert appended[:2] == ["20220401000100:20220401000200", "20220401000200:20220401000300"]
    assert len(appended) == 4
    report = f"{scratch}/report"
    df = reports.report_lines(spark, d, report)
    assert [r.value for r in spark.read.text(report).collect()] == \
        [r.line for r in df.orderBy("line_no").collect()]
    env = f"{scratch}/env"
    reports.encode_envelopes(spark, d, env)
    keys = [list(json.loads(r.value))[0] for r in spark.read.text(env).collect()]
    assert keys[:5] == ["Python", "Java", "Go", "Java", "Python"]

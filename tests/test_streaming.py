"""The streaming report: cut into micro-batches, stopped and resumed, or replayed, it agrees."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from repopulse.sources.tables import language_catalog, tracked_languages
from repopulse.streaming.feed_report import FeedReportJob


def _land_chunks(spark, src_dir, folder, chunks):
    """Write the feed lines as several files in arrival (received_at) order."""
    lines = pq.read_table(f"{src_dir}/feed_lines.parquet").to_pylist()
    lines.sort(key=lambda r: (r["received_at"], r["line_id"]))
    size = (len(lines) + chunks - 1) // chunks
    schema = pq.read_schema(f"{src_dir}/feed_lines.parquet")
    os.makedirs(folder)
    paths = []
    for i in range(chunks):
        part = lines[i * size:(i + 1) * size]
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(part, schema=schema), path)
        paths.append(path)
    return paths, lines


def _expected_totals(lines, langs):
    first = {}
    for r in sorted(lines, key=lambda r: r["line_id"]):
        try:
            obj = json.loads(r["value"])
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict) or not obj:
            continue
        key = next(iter(obj))
        arr = obj[key]
        if key not in langs or not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
            continue
        for e in arr:
            name = e.get("full_name")
            if name is not None and name not in first:
                first[name] = key
    return {x: sum(1 for v in first.values() if v == x) for x in langs}


def _totals(job):
    return {r.language: r.repos for r in job.totals().collect()}


def test_micro_batches_restart_and_one_shot_agree(spark, odd_dir, scratch):
    langs = tracked_languages(language_catalog(spark, odd_dir))
    paths, lines = _land_chunks(spark, odd_dir, f"{scratch}/land", 4)
    source = f"{scratch}/source"
    os.makedirs(source)
    # First two files, then stop; the rest arrive later and the job resumes from its checkpoint.
    for p in paths[:2]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    # Snapshots every two micro-batches, so reads also go through compacted state.
    job = FeedReportJob(spark, f"{scratch}/work", langs, compact_every=2)
    job.run(source, max_files_per_trigger=1)
    for p in paths[2:]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    resumed = FeedReportJob(spark, f"{scratch}/work", langs, compact_every=2).run(source, max_files_per_trigger=1)
    assert os.path.isdir(f"{scratch}/work/seen_snapshots/upto=1")

    one_shot = FeedReportJob(spark, f"{scratch}/once", langs).run(source)
    want = _expected_totals(lines, langs)
    assert {k: v for k, v in _totals(resumed).items() if v} == {k: v for k, v in want.items() if v}
    assert _totals(one_shot) == _totals(resumed)

    cols = ["batch_end", "language", "countrepository", "countoneminutepush", "AverageStar", "Toptenwords"]
    a = sorted(map(str, spark.read.parquet(f"{scratch}/work/history").select(*cols).collect()))
    b = sorted(map(str, spark.read.parquet(f"{scratch}/once/history").select(*cols).collect()))
    assert a == b


def test_replayed_micro_batch_changes_nothing(spark, odd_dir, scratch):
    langs = tracked_languages(language_catalog(spark, odd_dir))
    lines = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    job = FeedReportJob(spark, f"{scratch}/work", langs, compact_every=1)
    first, second = lines.where(F.col("line_id") % 2 == 0), lines.where(F.col("line_id") % 2 == 1)
    job.process(first, 0)
    job.process(second, 1)
    before = (sorted(map(str, job.totals().collect())), sorted(map(str, job.word_counts().collect())))
    job.process(second, 1)
    after = (sorted(map(str, job.totals().collect())), sorted(map(str, job.word_counts().collect())))
    assert before == after


def test_stream_equals_batch_under_both_semantics(spark, odd_dir):
    from repopulse.functions.time import batch_end
    from repopulse.operators.history import coded_history, stated_history
    from repopulse.sources import feed
    from repopulse.streaming.feed_report import feed_language_report, feed_language_report_coded

    langs = tracked_languages(language_catalog(spark, odd_dir))
    lines = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    ends = lines.select(batch_end("poll_at").alias("batch_end"))
    order = ["line_id", "pos"]
    tracked = feed.repo_rows(lines, langs).where(F.col("full_name").isNotNull())
    stream = feed_language_report(spark, odd_dir)
    batch = stated_history(tracked, langs, ends, order, "poll_at").select(*stream.columns)
    assert sorted(map(str, stream.collect())) == sorted(map(str, batch.collect()))
    every = feed.repo_rows(lines, None).where(F.col("full_name").isNotNull())
    stream_c = feed_language_report_coded(spark, odd_dir)
    batch_c = coded_history(every, ends, order, "poll_at").select(*stream_c.columns)
    assert sorted(map(str, stream_c.collect())) == sorted(map(str, batch_c.collect()))


def test_compaction_can_be_repeated(spark, odd_dir, scratch):
    langs = tracked_languages(language_catalog(spark, odd_dir))
    lines = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    job = FeedReportJob(spark, f"{scratch}/work", langs, keep_history=False, compact_every=0)
    job.process(lines.where(F.col("line_id") % 3 == 0), 0)
    job.process(lines.where(F.col("line_id") % 3 != 0), 1)
    before = sorted(map(str, job.word_counts().collect()))
    job.compact(1)
    job.compact(1)
    assert sorted(map(str, job.word_counts().collect())) == before
    assert sorted(map(str, job.seen.current().collect())) == sorted(map(str, job.seen.current(before=2).collect()))


def test_stream_collector_keeps_its_seen_list_across_restarts(spark, odd_dir, scratch):
    from repopulse.plans.pages import collector_envelopes
    from repopulse.sources.tables import tracked_tokens
    from repopulse.streaming.collector import CollectorStreamJob

    pages = pq.read_table(f"{odd_dir}/search_pages.parquet")
    rows = sorted(pages.to_pylist(), key=lambda p: p["page_id"])
    source = f"{scratch}/pages"
    os.makedirs(source)
    half = len(rows) // 2
    pq.write_table(pa.Table.from_pylist(rows[:half], schema=pages.schema), f"{source}/part-000.parquet")
    tokens = tracked_tokens(language_catalog(spark, odd_dir))
    CollectorStreamJob(spark, f"{scratch}/work", tokens, compact_every=1).run(source)
    pq.write_table(pa.Table.from_pylist(rows[half:], schema=pages.schema), f"{source}/part-001.parquet")
    job = CollectorStreamJob(spark, f"{scratch}/work", tokens, compact_every=1).run(source)
    got = {r.page_id: json.loads(r.value) for r in job.result().collect()}
    want = {r.page_id: json.loads(r.value) for r in collector_envelopes(spark, odd_dir).collect()}
    assert got == want
    lines = spark.read.text(f"{scratch}/work/lines").count()
    assert lines == len(want)


def test_stream_on_the_hand_worked_scenario(spark, scratch):
    import datetime as dt

    from repopulse.plans.reports import envelopes
    from repopulse.schemas import OBSERVATION_SCHEMA
    from tests.golden import ROWS

    obs = spark.createDataFrame(ROWS, OBSERVATION_SCHEMA)
    lines = (envelopes(obs).select(F.col("first_seq").alias("line_id"), F.col("observed_at").alias("poll_at"),
                                   F.col("observed_at").alias("received_at"), "value"))
    # An empty Java envelope in the second batch, as a quiet poll sends it.
    empty = spark.createDataFrame([(100, dt.datetime(2022, 4, 1, 0, 1, 15), '{"Java": []}')],
                                  "line_id long, poll_at timestamp, value string") \
        .selectExpr("line_id", "poll_at", "poll_at AS received_at", "value")
    job = FeedReportJob(spark, f"{scratch}/work", ["Python", "Java", "Go"])
    job.process(lines.unionByName(empty), 0)
    h = {(r.batch_end, r.language): r for r in spark.read.parquet(f"{scratch}/work/history").collect()}
    b1, b2 = dt.datetime(2022, 4, 1, 0, 1), dt.datetime(2022, 4, 1, 0, 2)
    assert [(h[(b2, x)].countrepository, h[(b2, x)].countoneminutepush, h[(b2, x)].AverageStar)
            for x in ("Go", "Java", "Python")] == [(2, 0, 3.5), (1, 0, 5.0), (4, 2, 0.8)]
    assert (h[(b1, "Python")].countrepository, h[(b1, "Python")].AverageStar) == (3, 0.3)

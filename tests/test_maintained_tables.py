"""Tables that are maintained batch by batch keep what was stored before."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repopulse.functions.time import batch_end, format_utc, parse_pushed_at
from repopulse.operators.merge import merge_latest, read_latest
from repopulse.plans import feed as feed_jobs
from repopulse.sinks.tables import merge_rows, read_history, write_history
from repopulse.sources import feed
from repopulse.streaming.feed_report import FeedReportJob

POLL = dt.datetime(2026, 3, 2, 10, 0, 15)
GOOD = '{"Python": [{"full_name": "a/b", "stargazers_count": 3, "description": "some words"}]}'


def lines(spark, values, first=1):
    rows = [(first + i, POLL, POLL, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, poll_at timestamp, received_at timestamp, value string")


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_late_and_repeated_sightings_join_the_stored_ones(spark, scratch):
    obs = spark.createDataFrame([(i, POLL, f"a/{i % 3}", i) for i in range(6)],
                                "seq long, observed_at timestamp, full_name string, stargazers_count long")
    obs = obs.withColumn("batch_end", batch_end("observed_at"))
    merge_latest(obs, f"{scratch}/once")
    for part in ("seq IN (1, 2, 5)", "seq IN (0, 5)", "seq >= 3", "seq < 0"):
        merge_latest(obs.where(part), f"{scratch}/parts")
    assert rows_of(read_latest(spark, f"{scratch}/once")) == rows_of(read_latest(spark, f"{scratch}/parts"))


def test_several_tasks_write_a_busy_hour(spark, scratch):
    obs = spark.range(20000, numPartitions=4).select(
        F.col("id").alias("seq"), F.lit(POLL).alias("observed_at"), F.sha2(F.col("id").cast("string"), 256).alias("full_name"))
    obs = obs.withColumn("batch_end", batch_end("observed_at"))
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for size in sizes:
        spark.conf.set(size, "100k")
    try:
        merge_latest(obs, f"{scratch}/latest")
        merge_rows(obs.withColumn("hour", format_utc("batch_end", "yyyyMMddHH")), f"{scratch}/rows", "hour", ["seq"])
    finally:
        for size in sizes:
            spark.conf.unset(size)
    for name in ("latest", "rows"):
        table = spark.read.parquet(f"{scratch}/{name}")
        assert table.select("hour").distinct().count() == 1 and table.count() == 20000
        assert table.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 10000


def test_ingest_keeps_earlier_lines_and_survives_bad_ones(spark, scratch):
    feed_jobs.ingest_lines(lines(spark, ["", "{"]), scratch)
    assert spark.read.parquet(f"{scratch}/observations").count() == 0
    feed_jobs.ingest_lines(lines(spark, [GOOD], 5), scratch)
    feed_jobs.ingest_lines(lines(spark, [GOOD], 9), scratch)
    feed_jobs.ingest_lines(lines(spark, [GOOD], 9), scratch)
    assert {r.line_id for r in spark.read.parquet(f"{scratch}/observations").collect()} == {5, 9}
    assert spark.read.parquet(f"{scratch}/rejects").count() == 2


def test_rows_without_a_time_are_kept(spark, scratch):
    for line in (1, 2, 2):
        merge_rows(spark.createDataFrame([(line, None)], "line_id long, hour string"), f"{scratch}/t", "hour", ["line_id"])
    assert sorted(r.line_id for r in spark.read.parquet(f"{scratch}/t").collect()) == [1, 2]


def test_rerun_of_one_batch_leaves_the_others(spark, scratch):
    history = spark.createDataFrame([(POLL, "Go", 1), (POLL + dt.timedelta(minutes=1), "Go", 2)],
                                    "batch_end timestamp, language string, countrepository long")
    write_history(history, f"{scratch}/h")
    write_history(history.where("countrepository = 2").withColumn("countrepository", F.lit(5).cast("long")), f"{scratch}/h")
    assert sorted(r.countrepository for r in read_history(spark, f"{scratch}/h").collect()) == [1, 5]


@pytest.mark.parametrize("first", [["{", ""], ['{"Cobol": [{"full_name": "x/y"}]}'], ['{"Python": [{"full_name": "x/y"}]}']])
def test_stream_survives_a_first_batch_with_nothing_to_count(spark, scratch, first):
    job = FeedReportJob(spark, scratch, ["Python", "Go"])
    job.process(lines(spark, first), 0)
    job.process(lines(spark, [GOOD], 10), 1)
    last = {r.language: r for r in read_history(spark, f"{scratch}/history").collect()}
    assert last["Python"].countrepository == 1 + ("x/y" in first[0] and "Python" in first[0])


@pytest.mark.parametrize("value, valid", [
    (GOOD, True), ('{"Python": []}', True), ('{"Python": [], "more": 1}', True),
    ('{"Python": []} trailing', False), ('{"Python": []}}', False), ("{'Python': []}", False),
    ('{"Python": "[]"}', False), ('{"Python": ["{abc"]}', False),
    ('{"Python": [{"full_name": "a/b", "stargazers_count": NaN}]}', False)])
def test_only_envelopes_to_the_letter_are_valid(spark, value, valid):
    assert feed.envelope_parts(lines(spark, [value])).first()["valid"] is valid


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 doesn't exist there on the first day, and 01:30 comes twice on the second.
        for text in ("2026-03-08T02:30:00", "2026-11-01T05:30:00", "2026-11-01T06:30:00"):
            row = spark.range(1).select(parse_pushed_at(F.lit(text + "Z")).alias("t")).select(
                format_utc("t", "yyyy-MM-dd'T'HH:mm:ss").alias("s")).first()
            assert row.s == text
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_offsets_of_every_iso_form(spark):
    texts = ["2026-01-01T02:00:00+0200", "2026-01-01T02:00:00+02", "2026-01-01T02:00:00+02:00", "2026-01-01T00:00Z"]
    df = spark.createDataFrame([(t,) for t in [*texts, "2026-01-01T00:00:00"]], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_pushed_at("t"))).collect()]
    assert got == [1767225600] * 4 + [None]

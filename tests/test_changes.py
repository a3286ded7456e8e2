"""Past states of repositories against a plain reading of the rows, in any order of merging."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from repopulse.functions.time import batch_end
from repopulse.operators.changes import versions
from repopulse.operators.merge import merge_latest
from repopulse.schemas import OBSERVATION_SCHEMA
from repopulse.streaming.history_check import compare_histories

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def made_rows(n=600):
    pick = random.Random(5)
    return [(i, START + dt.timedelta(seconds=15 * i), pick.choice(["Go", "Go", None]), pick.choice(["hot/repo", "hot/repo", "a/b", "A/b"]),
             None, pick.choice([None, 1, 1, 1]), pick.choice(["x", "x", "x", None])) for i in range(n)]


def expected(rows):
    out = {}
    for seq, seen, language, name, _, stars, text in sorted(rows, key=lambda r: r[0]):
        history = out.setdefault(name, [])
        if history and history[-1][5:] == [language, stars, text]:
            history[-1][4] += 1
            continue
        if history:
            history[-1][3] = seen
        history.append([len(history) + 1, seq, seen, None, 1, language, stars, text])
    seconds = lambda x: int(x.timestamp()) if isinstance(x, dt.datetime) else x
    return sorted(str([name, *map(seconds, v)]) for name, history in out.items() for v in history)


def found(df):
    return sorted(str(list(row)) for row in df.withColumns({c: F.unix_seconds(c) for c in ("valid_from", "valid_to")}).collect())


@pytest.mark.parametrize("stretch", [1, 7, 1 << 20])
def test_versions_do_not_depend_on_stretches(spark, stretch):
    rows = made_rows()
    table = spark.createDataFrame(rows + rows[::5], OBSERVATION_SCHEMA).repartition(4)
    assert found(versions(table, stretch)) == expected(rows)


def test_rows_are_read_once(spark):
    rows, read = made_rows(), spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    table = spark.createDataFrame(rows, OBSERVATION_SCHEMA).mapInPandas(counted, OBSERVATION_SCHEMA)
    assert found(versions(table, 50)) == expected(rows)
    assert read.value == len(rows)


def test_merging_late_and_repeated_rows(spark, scratch):
    rows = made_rows(300)
    table = lambda some: spark.createDataFrame(some, OBSERVATION_SCHEMA).withColumn("batch_end", batch_end("observed_at"))
    for name, parts in {"a": [rows], "b": [rows[1::2], rows[::2], rows[100:150]]}.items():
        for part in parts:
            merge_latest(table(part), f"{scratch}/{name}")
    assert [found(versions(spark.read.parquet(f"{scratch}/{name}"))) for name in "ab"] == [expected(rows)] * 2


def test_missing_batches_keep_the_last_figures(spark):
    end = lambda m: START + dt.timedelta(minutes=m)
    schema = "batch_end timestamp, language string, countrepository long, countoneminutepush long, AverageStar double, Toptenwords array<struct<word: string, n: long>>"
    feed = spark.createDataFrame([(end(2), "Go", 3, 1, 1.5, [("a", 1)]), (end(3), "Go", 4, 2, 1.5, [("a", 2)])], schema)
    table = spark.createDataFrame([(end(1), "Go", 3, 1, 1.5, [("a", 1)]), (end(2), "Go", 3, 1, 1.5, [("a", 1)]), (end(4), "Go", 4, 0, 1.5, [("a", 2)])], schema)
    rows = compare_histories(feed, table, ["Go"]).orderBy("batch_end").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (0, 3, 0, 1, 0.0, 1.5, False, False), (3, 3, 1, 1, 1.5, 1.5, True, True),
        (4, 3, 2, 0, 1.5, 1.5, False, False), (4, 4, 0, 0, 1.5, 1.5, True, True)]

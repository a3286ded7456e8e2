"""Landed responses through collector, text lines and report; text lines and landed JSON on their own."""

import datetime as dt
import json
import os

from repopulse.plans.reports import envelopes
from repopulse.sinks.text import land_lines
from repopulse.sources.feed import parse_feed, read_text_lines
from repopulse.sources.pages import read_landed_pages
from repopulse.sources.tables import observations
from repopulse.streaming.search_dashboard import SearchDashboardJob

UTC = dt.timezone.utc


def land(folder, language, name, *pages):
    """Write made-up responses: (page_id, minute, status, items), or text as it is."""
    lines = []
    for page in pages:
        if isinstance(page, str):
            lines.append(page)
            continue
        page_id, minute, status, items = page
        repos = items and [{"full_name": n, "pushed_at": f"2026-03-02T00:{minute:02}:30Z", "stargazers_count": stars,
                            "description": text} for n, stars, text in items]
        lines.append(json.dumps({"page_id": page_id, "fetched_at": f"2026-03-02T00:{minute:02}:40.123456Z",
                                 "http_status": status, "items": repos}))
    os.makedirs(f"{folder}/language={language}", exist_ok=True)
    with open(f"{folder}/language={language}/{name}.json", "w") as file:
        file.write("\n".join(lines))


def results(job):
    return {(r.batch_end.minute, r.LanguageName): (r.countrepository, r.countoneminutepush, r.AverageStar,
                                                  [tuple(w) for w in r.Toptenwords]) for r in job.result().collect()}


def test_stop_between_the_streams(spark, scratch, capfd):
    landed, sent = f"{scratch}/landed", f"{scratch}/sent"
    os.makedirs(sent)

    def post(batch_end, body):
        """Keeps each body, and fails for one batch."""
        if batch_end.minute == 2:
            raise ConnectionError("made up")
        with open(f"{sent}/{batch_end.minute}-{os.getpid()}-{len(os.listdir(sent))}", "w") as file:
            file.write(body)

    job = lambda: SearchDashboardJob(spark, f"{scratch}/work", {"Py": "Python", "CPP": "C++"}, post)
    land(landed, "Py", "a", (1, 0, 200, [("x/a", 4, "big tool"), (None, 1, "no name"), ("x/b", None, None)]), (3, 1, 200, [("x/a", 9, "again")]),
         (4, 1, 403, None), '{"page_id": 5, "fetched_at": "2026-03-02T00:01')
    land(landed, "CPP", "a", (6, 3, 200, [("x/late", 7, "seven"), (None, 5, "nameless too")]))
    land(landed, "Rust", "a", (7, 9, 200, [("x/rust", 1, "untracked")]))
    job().collect(landed)  # Stops here; the report goes on in another run.
    again = job()
    again.analyse()
    first = results(again)
    assert first == {
        (1, "Python"): (3, 3, 2.5, [("big", 1), ("name", 1), ("no", 1), ("tool", 1)]), (1, "C++"): (0, 0, 0.0, []),
        (2, "Python"): (3, 0, 2.5, [("big", 1), ("name", 1), ("no", 1), ("tool", 1)]), (2, "C++"): (0, 0, 0.0, []),
        (3, "Python"): (3, 0, 2.5, [("big", 1), ("name", 1), ("no", 1), ("tool", 1)]), (3, "C++"): (0, 0, 0.0, []),
        (4, "Python"): (3, 0, 2.5, [("big", 1), ("name", 1), ("no", 1), ("tool", 1)]), (4, "C++"): (1, 1, 7.0, [("seven", 1)])}
    assert [r.damaged for r in again.damaged().collect()] == ['{"page_id": 5, "fetched_at": "2026-03-02T00:01']
    printed = capfd.readouterr().out
    assert [f"batch 2026-03-02 00:0{m}:00, 2 languages" in printed for m in (1, 2, 4)] == [True] * 3
    bodies = [json.loads(open(f"{sent}/{name}").read()) for name in os.listdir(sent)]
    assert sorted(b["countrepository"] for b in bodies) == [[0, 3], [1, 3]]

    # Nothing new changes nothing; a late page takes its repository back from a later one.
    again.run(landed)
    assert results(again) == first
    land(landed, "Py", "b", (2, 1, 200, [("x/late", 1, "one")]))
    final = results(job().run(landed))
    assert final[2, "Python"][:3] == (4, 1, 2.0) and final[4, "C++"] == (0, 0, 0.0, []) and final[4, "Python"][:3] == (4, 0, 2.0)


def test_text_lines_come_back_with_time_and_order(spark, small_dir, scratch):
    rows = observations(spark, small_dir).where("observed_at < timestamp'2026-03-02 00:20:00'")
    lines = envelopes(rows).selectExpr("first_seq AS line_id", "observed_at AS poll_at", "value")
    land_lines(lines, f"{scratch}/text")
    query = (read_text_lines(spark, f"{scratch}/text", max_files_per_trigger=20).writeStream.format("parquet")
             .option("checkpointLocation", f"{scratch}/point").option("path", f"{scratch}/out").trigger(availableNow=True).start())
    query.awaitTermination()
    back = spark.read.parquet(f"{scratch}/out")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))
    fields = ["observed_at", "language", "full_name", "pushed_at", "stargazers_count", "description"]
    assert sorted(map(str, parse_feed(back).select(*fields).collect())) == sorted(map(str, rows.dropDuplicates(["seq"]).select(*fields).collect()))


def test_lines_share_a_file_while_their_numbers_follow(spark, scratch):
    poll = lambda s: dt.datetime(2026, 3, 2, 0, 0, s, tzinfo=UTC)
    lines = [(5, poll(0), "a"), (6, poll(0), ""), (7, poll(0), "b"), (9, poll(0), ""), (8, poll(15), "é")]
    land_lines(spark.createDataFrame(lines, "line_id long, poll_at timestamp, value string").repartition(3), f"{scratch}/t")
    back = read_text_lines(spark, f"{scratch}/t", streaming=False)
    assert sorted((r.line_id, r.poll_at.second, r.value) for r in back.collect()) == [
        (5, 0, "a"), (6, 0, ""), (7, 0, "b"), (8, 15, "é"), (9, 0, "")]
    folders = [name for _, names, _ in os.walk(f"{scratch}/t") for name in names if name.startswith("line=")]
    assert sorted(folders) == ["line=5", "line=8", "line=9"]


def test_landed_json_equals_the_table(spark, small_dir, scratch):
    pages = spark.read.parquet(f"{small_dir}/search_pages.parquet")
    (pages.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").partitionBy("language").json(f"{scratch}/day=1"))
    back = read_landed_pages(spark, scratch)
    assert back.where("damaged IS NOT NULL").isEmpty()
    assert sorted(map(str, back.drop("damaged").collect())) == sorted(map(str, pages.collect()))

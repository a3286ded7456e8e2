"""Archives survive an exact round trip; token counts after edits equal counting anew."""

import base64
import hashlib
import random

import pytest

from repopulse.llm import warc
from repopulse.llm.tokens import Encoder, build, edit, read_ranks


@pytest.mark.parametrize("split", ["128m", "777"])
def test_archives_round_trip(spark, scratch, split):
    # Made-up pages; some hold text that looks like a record of an archive.
    fake = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, "http://a\r\nX: y", fake + "WARC/1.1\r\nfoo"), (2, "u", "x"), (3, None, "x"), (4, "u", None), (5, "u", ""),
             (None, "u", "x"), (None, "u", "é"), (7, "u", "é" * 1500 + "WARC/1.1\r\n"), (8, "u", fake), (9, "u", "y\r\n\r\n")]
    pages += [(i, "u", "q" * (i % 97) + "WARC/1.1\r\n"[:i % 11] + str(i)) for i in range(100, 300)]
    largest = {}
    for i, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{scratch}/w")
        got = warc.page_records(spark, f"{scratch}/w").collect()
        payloads = {r.payload for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = []
    for i, _, html in pages:
        data, last = (html or "").encode(), largest[html or ""]
        revisit = last not in (-1, i)
        expected.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "revisit" if revisit else "response", last if revisit else None))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert payloads == {html or "" for _, _, html in pages}


def test_counts_follow_edits():
    encoder, pick = Encoder(read_ranks()), random.Random(1)
    some = ["a", "bc", " ", "  ", "\n", "é", "1", "22", "'s", "!", " the", "\t", "x" * 50, "中文", " of"]
    made = lambda n: "".join(pick.choice(some) for _ in range(n))
    for _ in range(200):
        text = made(pick.choice([0, 1, 5, 300, 2000]))
        changes = [(pick.randint(0, len(text) + 3), pick.choice([0, 1, 900]), made(pick.choice([0, 1, 400]))) for _ in range(3)]
        after, tree, _ = edit(text, build(text, encoder), changes, encoder)
        for at, removed, inserted in changes:
            text = text[:at] + inserted + text[at + removed:]
        assert after == text and tree.tokens == encoder.count(text)

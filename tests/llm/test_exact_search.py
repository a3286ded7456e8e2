"""Exact search against all products, on vectors that use both ways to leave vectors out."""

import random

from pyspark.sql import functions as F

from repopulse.llm.exact_search import largest_products, whole_numbers

SCHEMA = "id long, vector array<long>"


def expected(rows, queries, k):
    out = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)
        out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(out)


def check(spark, rows, queries, k=10):
    usable = lambda some: [(i, v) for i, v in some if i is not None and v is not None and None not in v]
    found = largest_products(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(queries, SCHEMA), k)
    assert sorted(map(tuple, found.collect())) == expected(usable(rows), usable(queries), k)


def test_lengths_and_directions_vary(spark):
    pick = random.Random(1)
    centres = [[pick.randint(-900, 900) for _ in range(12)] for _ in range(5)]
    rows = []
    for i in range(3000):
        # Some are narrow clusters, some point anywhere, and lengths differ a thousandfold.
        scale = 10 ** pick.uniform(-3, 0)
        rows.append((i, [round(scale * (x + pick.randint(-9, 9))) for x in pick.choice(centres)] if i % 3
                     else [round(scale * pick.randint(-900, 900)) for _ in range(12)]))
    check(spark, rows, rows[::60])


def test_odd_vectors(spark):
    same = [(i, [3, 4, 0]) for i in range(100, 400)]
    rows = same + [(1, [0, 0, 0]), (2, []), (3, None), (4, [1, None, 2]), (None, [9, 9, 9]), (5, [-1, -1, -1]), (6, [7]),
                   (7, [1 << 29, -(1 << 29), 1]), (8, [(1 << 29) + 1, 1 << 29, 1]), (5, [-1, -1, -1])]
    check(spark, rows, [rows[i] for i in (0, 150, 300, 301, 302, 303, 305, 306, 307)])


def test_fewer_vectors_than_asked_for(spark):
    rows = [(1, [1, 2]), (2, [3, -4]), (3, [0, 1])]
    check(spark, rows, rows)
    check(spark, rows[:1], rows[:1])
    check(spark, [], rows)
    check(spark, rows, [])


def test_whole_numbers(spark):
    rows = spark.createDataFrame([([0.5, -0.0001, 1.0],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in rows.select(whole_numbers(F.col("v"))).collect()] == [[512, -1, 1024], None, None, None, None, []]

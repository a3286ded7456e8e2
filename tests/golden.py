"""A nine-row scenario worked out by hand, landed as tables in a scratch folder."""

import datetime as dt

from repopulse.schemas import OBSERVATION_SCHEMA

D = dt.datetime


def t(h, m, s, day=1):
    return D(2022, 4, day, h, m, s) if day == 1 else D(2022, 3, 31, h, m, s)


ROWS = [
    (1, t(0, 0, 15), "Python", "a/one", t(0, 0, 0), 1, "A real-time C++ API, v2.0"),
    (2, t(0, 0, 15), "Python", "a/two", t(23, 59, 59, day=0), 0, None),
    (3, t(0, 0, 15), "Python", "a/three", t(0, 0, 10), 0, "API api"),
    (4, t(0, 0, 15), "Java", "b/one", t(0, 0, 5), 5, "café 数据"),
    (5, t(0, 0, 15), "Go", "c/one", t(0, 0, 5), 7, "123"),
    (6, t(0, 0, 30), "Java", "a/one", t(0, 0, 20), 99, "moved"),
    (7, t(0, 1, 15), "Python", "a/one", t(0, 1, 10), 50, "again"),
    (8, t(0, 1, 15), "Python", "a/four", t(0, 2, 30), 2, "API"),
    (9, t(0, 1, 15), "Go", "c/two", t(0, 0, 30), 0, "a\tb"),
]

CATALOG = [(1, "Python", "Python", 1, True), (2, "Java", "Java", 2, True), (3, "Go", "Go", 3, True),
           (10, "Ruby", "Ruby", None, False)]


def land(spark, folder, rows=ROWS):
    spark.createDataFrame(rows, OBSERVATION_SCHEMA).write.mode("overwrite").parquet(f"{folder}/observations.parquet")
    spark.createDataFrame(CATALOG, "lang_id long, name string, search_token string, poll_order int, tracked boolean") \
        .write.mode("overwrite").parquet(f"{folder}/language_catalog.parquet")
    return folder

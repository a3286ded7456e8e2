import datetime as dt

from repopulse.plans import history, running
from tests.golden import land

B1, B2 = dt.datetime(2022, 4, 1, 0, 1), dt.datetime(2022, 4, 1, 0, 2)


def _by_key(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_stated_history(spark, scratch):
    d = land(spark, scratch)
    h = _by_key(history.stated_language_history(spark, d).collect(), "batch_end", "language")
    assert [(h[(B1, x)].countrepository, h[(B1, x)].countoneminutepush, h[(B1, x)].AverageStar)
            for x in ("Go", "Java", "Python")] == [(1, 1, 7.0), (1, 1, 5.0), (3, 2, 0.3)]
    assert [(h[(B2, x)].countrepository, h[(B2, x)].countoneminutepush, h[(B2, x)].AverageStar)
            for x in ("Go", "Java", "Python")] == [(2, 0, 3.5), (1, 0, 5.0), (4, 2, 0.8)]
    words = [(w.word, w.n) for w in h[(B2, "Python")].Toptenwords]
    assert words == [("API", 3), ("A", 1), ("C", 1), ("api", 1), ("realtime", 1), ("v", 1)]
    assert h[(B1, "Go")].Toptenwords == []
    assert [(w.word, w.n) for w in h[(B2, "Go")].Toptenwords] == [("ab", 1)]
    assert [(w.word, w.n) for w in h[(B1, "Java")].Toptenwords] == [("caf", 1)]


def test_coded_history(spark, scratch):
    d = land(spark, scratch)
    h = _by_key(history.coded_language_history(spark, d).collect(), "batch_end", "LanguageName")
    assert (B1, "Go") not in h  # no words yet, so the coded result has no row
    assert [(h[(B2, x)].countrepository, h[(B2, x)].countoneminutepush, h[(B2, x)].AverageStar)
            for x in ("Go", "Java", "Python")] == [(2, 1, 3.5), (1, 1, 5.0), (4, 3, 0.7)]


def test_rounded_and_true_means(spark, scratch):
    d = land(spark, scratch)
    drift = _by_key(running.mean_drift_report(spark, d).collect(), "batch_end", "language")
    assert (drift[(B2, "Python")].stated, drift[(B2, "Python")].coded, drift[(B2, "Python")].diff) == (0.8, 0.7, -0.1)


def test_repeated_rows_change_nothing(spark, scratch):
    from tests.golden import ROWS
    d = land(spark, scratch, ROWS + ROWS[:4] + ROWS[6:7])
    again = history.stated_language_history(spark, d).collect()
    d2 = land(spark, scratch + "-once")
    once = history.stated_language_history(spark, d2).collect()
    assert sorted(map(str, again)) == sorted(map(str, once))


def test_console_output_prints_the_latest_batch(spark, scratch, capsys):
    from repopulse.sinks.console import print_batch
    d = land(spark, scratch)
    print_batch(history.coded_language_history(spark, d), 7)
    out = capsys.readouterr().out
    assert "batch 7" in out and "Python" in out and "0.7" in out


def test_ties_keep_the_first_ten_words_in_binary_order(spark, scratch):
    import datetime as dt2
    # Made-up repository: eleven words, each once, mixing cases so binary order matters.
    text = "delta Alpha echo bravo Zulu charlie golf foxtrot hotel india juliet"
    rows = [(1, dt2.datetime(2022, 4, 1, 0, 0, 15), "Python", "t/one", None, 1, text)]
    d = land(spark, scratch, rows)
    top = running.top_words(spark, d).orderBy("rank").collect()
    assert [r.word for r in top] == sorted(text.split())[:10]
    assert [r.rank for r in top] == list(range(1, 11))

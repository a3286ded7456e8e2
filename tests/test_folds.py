import random

from repopulse.operators.folds import fold_rounded_means, merge_rounded_mean, merge_top
from repopulse.plans.approx import frequent_words


def test_rounded_mean_drifts():
    state = merge_rounded_mean(None, 1, 3)
    assert state == (0.3, 3)
    assert merge_rounded_mean(state, 2, 1) == (0.7, 4)
    assert merge_rounded_mean(state, 0, 0) == state


def test_fold_reports_zero_before_any_star():
    out = list(fold_rounded_means([("b1", 0, 0), ("b2", 5, 1), ("b3", 0, 0)]))
    assert out == [("b1", 0.0, 0), ("b2", 5.0, 1), ("b3", 5.0, 1)]


def test_running_top_k_equals_brute_force():
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(40)]
    for _ in range(30):
        totals: dict[str, int] = {}
        state: dict[str, int] = {}
        for _batch in range(25):
            changed = {}
            for w in rng.sample(vocab, rng.randint(0, 8)):
                totals[w] = totals.get(w, 0) + rng.randint(1, 3)
                changed[w] = totals[w]
            # Only the best k changed words of a batch are handed to the fold.
            best = sorted(changed.items(), key=lambda t: (-t[1], t[0]))[:10]
            state = merge_top(state, best, 10)
            brute = dict(sorted(totals.items(), key=lambda t: (-t[1], t[0]))[:10])
            assert state == brute


def test_frequent_words_with_a_tiny_budget_stay_within_bound(spark):
    rng = random.Random(3)
    words = [("L", f"w{min(int(rng.paretovariate(1.2)), 300)}") for _ in range(20000)]
    df = spark.createDataFrame(words, "language string, word string").repartition(6)
    exact = {}
    for _, w in words:
        exact[w] = exact.get(w, 0) + 1
    got = {r.word: r.estimate for r in frequent_words(df, tracked=180).collect()}
    assert len(got) == 10
    for w, est in got.items():
        assert abs(exact[w] - est) <= len(words) / 51

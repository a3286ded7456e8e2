"""Made-up documents with every oddity that the operations must take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, shard int, size string"


def odd_rows():
    """Nulls in any column, empty and long texts, exact and near copies, repeated rows, odd characters."""
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 6))) for _ in range(400)]
    passage = lambda n: " ".join(pick.choice(words) for _ in range(n))
    base, shared = passage(300), passage(45)
    texts = [None, None, "", " \t\n", "one", "one", "One two three four", "one two three four", "é ü 中文 ...", "12 34", base, base]
    for i in range(40):
        own = base.split()
        for _ in range(i):
            own[pick.randrange(300)] = pick.choice(words)
        texts.append(" ".join(own))
    texts += [passage(pick.randint(3, 60)) + "\n" + shared + "\n" + passage(pick.randint(3, 300)) for _ in range(30)]
    texts += [passage(20_000), (passage(8) + "\n") * 5, "a b c d e " * 30, "###  $$ | & x"]
    rows = [(i, t, ["en", None, "fr"][i % 3], ["s1", "s2", None, ""][i % 4], i, "x") for i, t in enumerate(texts)]
    return rows + rows[20:22] + [(None, base, None, None, None, None), (None, None, None, None, None, None)]

"""The Merkle manifest against one that is built in plain Python."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from repopulse.llm.manifest import append_nodes, document_digest, fold, height, manifest, position
from tests.llm.rows import SCHEMA, odd_rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root of a list of digests, and the path of each."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, covers = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for k in range(len(run)):
                for leaf in below[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(sha("".join(run)))
            covers.append(sum(below[start:start + 16], []))
        nodes, below = above, covers
    return nodes[0], paths


def expected(rows):
    """Rows are (source, id, digest); the result is a set of (id, digest, subroot, root, path)."""
    trees = defaultdict(list)
    for source, *row in rows:
        trees[source].append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        trees[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    built = [climb([digest for _, digest in trees[source]]) for source in order]
    root, tops = climb([subroot for subroot, _ in built])
    return sorted(((i, digest, subroot, root, path + top) for source, (subroot, paths), top in zip(order, built, tops)
                   for (i, digest), path in zip(trees[source], paths)), key=str)


def found(proofs):
    return sorted(((r[0], r["leaf"], r["subroot"], r["root"], [tuple(step) for step in r["path"]]) for r in proofs.collect()), key=str)


def test_blocks_are_logs_in_postorder():
    for n in (1, 2, 15, 16, 17, 33, 255, 256):
        levels = height(n)
        log = append_nodes([sha(str(i)) for i in range(n)], levels)

        def visit(level, place):
            """Nodes in postorder, from the definition."""
            if level:
                below = -(-n // 16 ** (level - 1))
                for child in range(place * 16, min(place * 16 + 16, below)):
                    yield from visit(level - 1, child)
            yield level, place

        order = list(visit(levels, 0))
        assert len(log) == len(order)
        assert [position(level, place, n) for level, place in order] == list(range(len(order)))


def test_odd_documents(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA).withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.withColumn("leaf", document_digest())
    proofs = manifest(docs, "source", ["doc_id"], ["doc_id"])
    assert found(proofs) == expected([(r["source"], r["doc_id"], r["leaf"]) for r in docs.collect()])
    assert proofs.where(fold(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()


def test_one_large_tree_and_many_small_ones(spark):
    rows = [("big", i, sha(str(i))) for i in range(4500)] + [(f"s{i}", i, sha(f"s{i}")) for i in range(300)]
    proofs = manifest(spark.createDataFrame(rows, "source string, id long, leaf string").repartition(5), "source", ["id"], ["id"])
    assert found(proofs) == expected(rows)


def test_a_changed_row_does_not_fit(spark):
    rows = spark.range(40).select(F.col("id"), F.lit("a").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proofs = manifest(rows, "source", ["id"], ["id"])
    assert proofs.where(fold(F.sha2("leaf", 256), F.col("path")) == F.col("root")).isEmpty()


def test_no_rows(spark):
    assert manifest(spark.createDataFrame([], "source string, id long, leaf string"), "source", ["id"], ["id"]).isEmpty()

"""Count tokens, and keep the counts right when documents are edited.

A text is divided into leaves at places where the tokenizer's split pattern always begins a new
pre-token, so leaves can be encoded apart. A tree over the leaves holds the characters and tokens
below each node. An edit leads down the tree to the leaves it touches; only those are encoded
again, with a neighbour where the edit has spoiled the boundary, and the sums above are updated.
"""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm.annotate import annotate

# The split pattern of the byte-level vocabulary, and characters in a leaf, at least.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 400

# A pre-token always ends between a word character and a single space before another one.
_CUT = re.compile(r"(?<=\w)(?= \w)")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and ranks of a byte-level vocabulary file."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@dataclass
class Encoder:
    """Counts tokens; the tokenizer is built once in each process that uses it."""

    ranks: dict[bytes, int]
    built: object = None

    def __getstate__(self):
        return {"ranks": self.ranks, "built": None}

    def count(self, text: str) -> int:
        if self.built is None:
            import tiktoken
            self.built = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return len(self.built.encode_ordinary(text))


def leaves(text: str) -> list[str]:
    """The text in pieces that can be encoded apart."""
    out, begin = [], 0
    while begin < len(text):
        cut = _CUT.search(text, begin + LEAF)
        end = cut.start() if cut else len(text)
        out.append(text[begin:end])
        begin = end
    return out


class Tree:
    """Sums of characters and tokens over leaves; node ``i`` has the children ``2 i`` and ``2 i + 1``.

    ``sums`` has a row per node and ends with the used leaves; the root is row 1.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        # Rows of leaves follow as many inner rows, row 0 included: the next power of two.
        self.first = 1 << max(0, (len(sums) - 1).bit_length() - 1)

    @classmethod
    def of(cls, sizes: list[tuple[int, int]]) -> Tree:
        first = 1 << (max(1, len(sizes)) - 1).bit_length()
        sums = np.zeros((2 * first, 2), dtype=np.int64)
        sums[first:first + len(sizes)] = np.array(sizes, dtype=np.int64).reshape(-1, 2)
        low = first
        while low > 1:
            sums[low // 2:low] = sums[low:2 * low].reshape(-1, 2, 2).sum(axis=1)
            low //= 2
        return cls(sums)

    @property
    def leaves(self) -> np.ndarray:
        own = self.sums[self.first:]
        return own[:int(np.count_nonzero(own[:, 0]))]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one for the end), and where it begins."""
        node, begin = 1, 0
        at = min(at, int(self.sums[1, 0]) - 1)
        while node < self.first:
            node *= 2
            if at >= begin + self.sums[node, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return node - self.first, begin

    def replace(self, low: int, high: int, sizes: list[tuple[int, int]]) -> Tree:
        """Put other leaves in the place of ``low`` to ``high - 1``; sums change along their paths."""
        if len(sizes) != high - low:
            own = self.leaves.tolist()
            return Tree.of(own[:low] + sizes + own[high:])
        for leaf, size in enumerate(sizes, low):
            change, node = np.array(size) - self.sums[self.first + leaf], self.first + leaf
            while node:
                self.sums[node] += change
                node //= 2
        return self


def build(text: str, encoder: Encoder) -> Tree:
    return Tree.of([(len(leaf), encoder.count(leaf)) for leaf in leaves(text)])


def edit(text: str, tree: Tree, edits: list[tuple[int, int, str]], encoder: Encoder) -> tuple[str, Tree, int]:
    """Apply edits (place, characters removed, text put there) to a text and its tree.

    Each edit's place counts in the text that the edits before it have left; places and lengths
    beyond the text are cut back to it. Returns the characters encoded again as well.
    """
    encoded = 0
    for at, removed, inserted in edits:
        at = min(max(0, at), len(text))
        end = min(at + max(0, removed), len(text))
        after = text[:at] + inserted + text[end:]
        if not text:
            tree = build(after, encoder)
            encoded += len(after)
            text = after
            continue
        low, begin = tree.find(at)
        last, start = tree.find(max(at, end - 1))
        sizes, high = tree.leaves[:, 0], last + 1
        stop = start + int(sizes[last]) + len(after) - len(text)
        # A boundary that the edit has spoiled brings in the leaf beyond it.
        while low and not _CUT.match(after, begin):
            low -= 1
            begin -= int(sizes[low])
        while high < len(sizes) and (stop <= begin or not _CUT.match(after, stop)):
            stop += int(sizes[high])
            high += 1
        tree = tree.replace(low, high, [(len(leaf), encoder.count(leaf)) for leaf in leaves(after[begin:stop])])
        encoded += stop - begin
        text = after
    return text, tree, encoded


TREE = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("tree", T.ArrayType(T.LongType(), False))])
EDITS = T.ArrayType(T.StructType([T.StructField("at", T.IntegerType()), T.StructField("removed", T.IntegerType()),
                                  T.StructField("inserted", T.StringType())]))


def count_tokens(docs: DataFrame, encoder: Encoder, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``tree``, which later edits start from. A null text has no tokens."""
    sent = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(texts: pa.Array) -> list:
        trees = [build(t or "", sent.value) for t in texts.to_pylist()]
        return [[t.tokens for t in trees], [t.sums.ravel() for t in trees]]

    return annotate(docs, text, TREE, run, keep)


def recount_tokens(docs: DataFrame, encoder: Encoder, keep: list[str] | None = None, text: str = "text",
                   edits: str = "edits") -> DataFrame:
    """Bring ``n_tokens`` and ``tree`` up to date with the column ``edits`` (see :func:`edit`).

    ``text`` is the text before the edits. Adds ``n_encoded``, the characters that had to be
    encoded again. Null edits, and parts of them that are null, change nothing.
    """
    sent = docs.sparkSession.sparkContext.broadcast(encoder)
    fields = T.StructType([*TREE.fields, T.StructField("n_encoded", T.LongType())])

    def run(rows: pa.Array) -> list:
        out = []
        for row in rows.to_pylist():
            changes = [(e["at"] or 0, e["removed"] or 0, e["inserted"] or "") for e in row["edits"] or [] if e]
            tree = Tree(np.array(row["tree"], dtype=np.int64).reshape(-1, 2))
            out.append(edit(row["text"] or "", tree, changes, sent.value)[1:])
        return [[t.tokens for t, _ in out], [t.sums.ravel() for t, _ in out], [n for _, n in out]]

    keep = docs.columns if keep is None else keep
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.struct(
        F.col(text).alias("text"), F.col("tree").alias("tree"), F.col(edits).cast(EDITS).alias("edits")).alias("edited row"))
    return annotate(rows, "edited row", fields, run, keep)

"""Identify languages by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary. A word can be cut
into pieces in many ways; the forward algorithm sums the probabilities of all of them, so no
single segmentation has to be right. The piece probabilities are learned from labelled documents
by expectation maximisation over the same segmentations. A text's words are scored once per
different spelling, for all languages at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm import textscan as ts
from repopulse.llm.annotate import annotate, numbered
from repopulse.llm.staging import documents, staged

# Labelled documents per language that are learned from, at most; chosen by a seeded hash.
SAMPLE = 2_000
ROUNDS = 3
UNKNOWN = "und"

LONGEST_PIECE = 12
# After this many bytes of a word, its probabilities are brought back into range. While learning,
# longer words are cut there instead.
STRETCH = 40
# Texts are scored in slices of about this many bytes; the lattice takes a hundred times as much.
SLICE_BYTES = 512 << 10
# Probability of a byte that no piece covers, and a factor per byte against underflow.
STRAY, SCALE = 1e-7, 32.0
# Different words whose scores a task remembers.
REMEMBERED = 300_000

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[0x61:0x7B] = _LETTERS[0x80:] = True
_FILTER_BITS = 22


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a SentencePiece vocabulary that are made of letters; a space marks a word's start."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    found = set()
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).lower().replace("▁", " ").encode()
            if len(piece) <= LONGEST_PIECE and _LETTERS[np.frombuffer(piece.lstrip(b" "), np.uint8)].all() \
                    and piece.strip() and b" " not in piece[1:]:
                found.add(piece)
    return sorted(found)


@dataclass
class Vocabulary:
    """Finds pieces by hash."""

    hashes: np.ndarray  # sorted; a piece's number is its place here
    filter: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> Vocabulary:
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = np.sort(ts.range_hashes(ts.rolling_prefix(data), np.concatenate(([0], ends[:-1])), ends))
        seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(hashes, seen)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their numbers."""
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        known = self.hashes[at] == hashes[maybe]
        return maybe[known], at[known]


@dataclass
class Lattice:
    """All segmentations of some stretches of text: an edge for each piece at each place.

    Nodes are byte positions; stretch ``i`` runs from node ``starts[i]`` to ``ends[i]``. Edges are
    sorted by how far into its stretch they end. Piece number ``len(vocabulary)`` is a stray byte.
    """

    starts: np.ndarray
    ends: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    steps: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary) -> Lattice:
        """``data`` holds the stretches one after the other."""
        starts = np.concatenate(([0], np.cumsum(sizes)))[:-1] + np.arange(len(sizes))
        # One node more than bytes in each stretch: node = byte position + stretch number.
        own = np.repeat(np.arange(len(sizes)), sizes)
        inside = np.arange(len(data)) - (starts - np.arange(len(sizes)))[own] + 1  # bytes up to and with this one
        prefix = ts.rolling_prefix(data)
        found = [(np.arange(len(data)), np.full(len(data), len(vocabulary.hashes)), 1)]
        for size in range(1, LONGEST_PIECE + 1):
            last = np.flatnonzero(inside >= size)
            if not len(last):
                break
            at, piece = vocabulary.find(ts.range_hashes(prefix, last + 1 - size, last + 1))
            found.append((last[at], piece, size))
        last = np.concatenate([x for x, _, _ in found])
        piece = np.concatenate([x for _, x, _ in found])
        size = np.concatenate([np.full(len(x), n, dtype=np.int64) for x, _, n in found])
        order = np.lexsort((last, inside[last]))
        last, piece, size = last[order], piece[order], size[order]
        end = last + own[last] + 1
        longest = int(inside.max()) if len(inside) else 0
        return cls(starts, starts + sizes, end - size, end, piece,
                   np.searchsorted(inside[last], np.arange(1, longest + 2)))

    def forward(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Summed probability of all ways to reach each node; ``odds`` has a row per piece.

        Every ``STRETCH`` bytes, the nodes from which pieces can go on are divided by the largest of
        them. The second result is the logarithm of those factors, for each stretch of text.
        """
        reach = np.zeros((int(self.ends[-1]) + 1, odds.shape[1]))
        reach[self.starts] = 1.0
        shift = np.zeros((len(self.starts), odds.shape[1]))
        for step, (a, b) in enumerate(zip(self.steps[:-1], self.steps[1:]), 1):
            ends = self.end[a:b]
            first = np.flatnonzero(np.concatenate(([True], ends[1:] != ends[:-1])))
            reach[ends[first]] = np.add.reduceat(reach[self.begin[a:b]] * odds[self.piece[a:b]], first, axis=0)
            if step % STRETCH == 0:
                longer = np.flatnonzero(self.ends - self.starts > step)
                nodes = self.starts[longer][:, None] + np.arange(step - LONGEST_PIECE + 1, step + 1)
                largest = reach[nodes].max(axis=1)
                reach[nodes] /= largest[:, None]
                shift[longer] += np.log(largest)
        return reach, shift

    def expected(self, odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, for one language, when stretch ``i`` occurs ``counts[i]`` times."""
        reach = self.forward(odds[:, None])[0][:, 0]
        rest = np.zeros_like(reach)
        rest[self.ends] = counts / reach[self.ends]
        uses = np.zeros(len(self.piece))
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1]):
            through = odds[self.piece[a:b]] * rest[self.end[a:b]]
            uses[a:b] = reach[self.begin[a:b]] * through
            np.add.at(rest, self.begin[a:b], through)
        return np.bincount(self.piece, uses, len(odds))


def spell(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with a space before each, one after the other: their bytes and sizes."""
    sizes = ends - starts + 1
    first = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(first[-1]) - np.repeat(first[:-1] - starts + 1, sizes)
    out = data[np.maximum(at, 0)]
    out[first[:-1]] = 0x20
    return out, sizes


def cut(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words of some sizes: their sizes, and each one's word."""
    pieces = -(-sizes // STRETCH)
    word = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.minimum(STRETCH, sizes[word] - nth * STRETCH), word


@dataclass
class Model:
    """Piece probabilities, one column per language, scaled by ``SCALE`` for each byte."""

    vocabulary: Vocabulary
    languages: list[str]
    odds: np.ndarray
    known: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint64))
    scores: np.ndarray | None = None

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language, up to a constant per word."""
        lattice = Lattice.build(*spell(data, starts, ends), self.vocabulary)
        reach, shift = lattice.forward(self.odds)
        return np.log(reach[lattice.ends]) + shift

    def score(self, s: ts.Slice) -> np.ndarray:
        """Log-probability of each text in each language."""
        low = ts.LOWER[s.data]
        words = ts.find_words(ts.Slice(0, low, s.offsets), _LETTERS)
        total = np.zeros((s.n, len(self.languages)))
        if not len(words.starts):
            return total
        hashes, first, at = np.unique(ts.word_hashes(low, words), return_index=True, return_inverse=True)
        if self.scores is None or len(self.known) > REMEMBERED:
            self.known, self.scores = np.zeros(0, dtype=np.uint64), np.zeros((0, len(self.languages)))
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any():
            made = self.word_scores(low, words.starts[first[new]], words.ends[first[new]])
            self.known = np.concatenate([self.known, hashes[new]])
            order = np.argsort(self.known)
            self.known, self.scores = self.known[order], np.concatenate([self.scores, made])[order]
        rows = np.searchsorted(self.known, hashes)[at.ravel()]
        owners = words.owners
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(owners, self.scores[rows, k], s.n)
        return total


def has_letters(s: ts.Slice) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    letters = (ts.LOWER[s.data] >= 0x61) & (ts.LOWER[s.data] <= 0x7A)
    out = np.diff(np.concatenate(([0], np.cumsum(letters)))[s.offsets]) > 0
    beyond = np.diff(np.concatenate(([0], np.cumsum(s.data >= 0x80)))[s.offsets]) > 0
    for d in np.flatnonzero(~out & beyond):
        text = s.data[s.offsets[d]:s.offsets[d + 1]].tobytes().decode("utf-8", "replace")
        out[d] = any(c.isalpha() for c in text)
    return out


def identify_texts(texts: pa.Array, model: Model) -> list:
    """Language and its probability among the known ones, for each text."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    languages, scores = [], []
    for s in ts.slices(texts, SLICE_BYTES):
        logs = model.score(s)
        best = logs.argmax(axis=1)
        sure = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        some = has_letters(s)
        languages.append(names[np.where(some, best, len(model.languages))])
        scores.append(np.where(some, sure, 0.0))
    return [np.concatenate(languages), np.concatenate(scores)]


FIELDS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def identify(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1). A text that is null or has no letter is ``und`` with 0.

    Whole texts are scored. With no language known every text is ``und``.
    """
    if not model.languages:
        rows = docs.select(*[docs[f"`{c}`"] for c in keep if c.lower() not in FIELDS.names])
        return rows.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, text, FIELDS, lambda column: identify_texts(column, sent.value), keep)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word by language."""
    for batch in batches:
        if not batch.num_rows:
            continue
        tongue = batch.column("tongue").to_numpy(zero_copy_only=False)
        for s in ts.slices(batch.column("text")):
            low = ts.LOWER[s.data]
            words = ts.find_words(ts.Slice(0, low, s.offsets), _LETTERS)
            own = tongue[s.first + words.owners]
            keys = ts.word_hashes(low, words) ^ ts.mix(own.astype(np.uint64) + np.uint64(1))
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            spelled = [low[a:b].tobytes() for a, b in zip(words.starts[first], words.ends[first])]
            yield pa.RecordBatch.from_arrays([pa.array(own[first], pa.int32()), pa.array(spelled, pa.binary()),
                                              pa.array(n, pa.int64())], ["tongue", "word", "n"])


def train(docs: DataFrame, pieces: list[bytes], sample: int = SAMPLE, rounds: int = ROUNDS) -> Model:
    """Learn from labelled documents (text, lang, key); at most ``sample`` of each language, by ``key``.

    Rows without a text or language are left out. The words of the sample are counted once; each
    round then sums the expected uses of pieces over them.
    """
    spark = docs.sparkSession
    order = Window.partitionBy("lang").orderBy("key")
    chosen = (docs.where("lang IS NOT NULL AND text IS NOT NULL AND key IS NOT NULL").select("lang", "key")
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= sample).drop("nth"))
    limits = {r["lang"]: r["key"] for r in chosen.groupBy("lang").agg(F.max("key").alias("key")).collect()}
    languages = sorted(limits)
    vocabulary = Vocabulary.of(pieces)
    # A byte of a piece scales like a stray byte, so all segmentations of a word scale alike.
    lengths = dict(zip(Vocabulary.of(pieces).hashes.tolist(), range(len(pieces))))
    size = np.ones(len(pieces) + 1)
    for piece in pieces:
        data = np.frombuffer(piece, dtype=np.uint8)
        size[lengths[int(ts.range_hashes(ts.rolling_prefix(data), np.array([0]), np.array([len(data)]))[0])]] = len(data)
    scale = SCALE ** size
    odds = np.full((len(pieces) + 1, len(languages)), 1.0 / max(1, len(pieces)))
    odds[-1] = STRAY
    if languages:
        # One row per language, as in the driver's own table: the last key taken from it.
        taken = spark.createDataFrame([(name, i, limits[name]) for i, name in enumerate(languages)],
                                      "lang string, tongue int, last long")
        words = staged(docs.join(F.broadcast(taken), "lang").where("key <= last").select("text", "tongue")
                       .mapInArrow(_count_words, "tongue int, word binary, n long")
                       .groupBy("tongue", "word").agg(F.sum("n").alias("n")), "words")
        for _ in range(rounds):
            sent = spark.sparkContext.broadcast((vocabulary, odds * scale[:, None]))

            def expect(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
                lookup, scaled = sent.value
                for batch in batches:
                    tongue, n = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("tongue", "n"))
                    for s in ts.slices(batch.column("word"), SLICE_BYTES):
                        own, times = (x[s.first:s.first + s.n] for x in (tongue, n))
                        for k in np.unique(own):
                            here = np.flatnonzero(own == k)
                            data, sizes = spell(s.data, s.offsets[here], s.offsets[here + 1])
                            sizes, word = cut(sizes)
                            uses = Lattice.build(data, sizes, lookup).expected(scaled[:, k], times[here][word].astype(float))
                            some = np.flatnonzero(uses[:-1])
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(some), k), pa.int32()), pa.array(some, pa.int32()),
                                 pa.array(uses[some], pa.float64())], ["tongue", "piece", "uses"])

            uses = (words.mapInArrow(expect, "tongue int, piece int, uses double")
                    .groupBy("tongue", "piece").agg(F.sum("uses").alias("uses")).toArrow())
            table = np.full((len(pieces), len(languages)), 0.1)
            np.add.at(table, (uses["piece"].to_numpy(), uses["tongue"].to_numpy()), uses["uses"].to_numpy())
            odds[:-1] = table / table.sum(axis=0)
    return Model(vocabulary, languages, odds * scale[:, None])


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(column, folds: int = 4) -> F.Column:
    """Which of ``folds`` parts an id belongs to, by the CRC-32 of its text; null has none."""
    return F.crc32(column.cast("string").cast("binary")) % folds


def train_on(docs: DataFrame, pieces_path: str | None = None) -> Model:
    """A model of the documents' own languages; a quarter of the labels, by id, is held out."""
    rows = docs.where(fold(F.col("doc_id")) != 2).select("text", "lang", F.xxhash64(F.lit(5), "doc_id").alias("key"))
    return train(rows, read_pieces(pieces_path or vocabulary_path()))


def document_languages(spark: SparkSession, data_dir: str, pieces_path: str | None = None) -> DataFrame:
    """Every document's predicted language and how sure the prediction is."""
    docs = documents(spark, data_dir)
    rows = identify(docs, train_on(docs, pieces_path), ["doc_id"])
    return rows.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 2, F.lit(False)).alias("held_out"),
                       "lang_pred", "score")


def with_language(docs: DataFrame, least: float = 0.5, pieces_path: str | None = None) -> DataFrame:
    """The documents in a known language, in their own columns; the others have no letters or fit none."""
    model = train_on(docs, pieces_path)
    rows, text = numbered(docs, "text")
    found = identify(rows, model, rows.columns, text)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(*rows.columns).toDF(*docs.columns)

"""Language identification by cross-parsing.

For each language a suffix automaton is built from labelled text.  A text is then
parsed with it: from the start, the longest string that occurs in the labelled
text is one phrase, then the next begins.  Text in the automaton's own language
needs few, long phrases.  The language with the fewest phrases per byte wins.

Automata come from a bounded sample of labelled text, ``LETTERS`` characters per
language, taken over many documents.  A transition table holds for every state and
byte the next state, with a mark where a phrase ends, so numpy walks
thousands of texts at once; long texts are walked in pieces, each of which begins
a phrase in every language alike.

Texts that are null or have no letter are ``und`` with score 0, as is every text if
there is nothing to learn from.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTERS = 30_000
PER_TEXT = 300
PIECE = 256
_LETTER = re.compile(r"[^\W\d_]")
_MARK = 1 << 30


def _automaton(codes: list[int], n_codes: int) -> np.ndarray:
    """Transition table of the suffix automaton of ``codes``: [state, code] to the
    next state; where no string goes on, a new phrase begins and is marked."""
    links, lengths, moves, last = [-1], [0], [{}], 0
    for c in codes:
        new = len(links)
        links.append(0)
        lengths.append(lengths[last] + 1)
        moves.append({})
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = links[p]
        if p >= 0:
            q = moves[p][c]
            if lengths[q] == lengths[p] + 1:
                links[new] = q
            else:
                copy = len(links)
                links.append(links[q])
                lengths.append(lengths[p] + 1)
                moves.append(dict(moves[q]))
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = links[p]
                links[q] = links[new] = copy
        last = new
    root = np.full(n_codes, _MARK, np.int32)
    for c, to in moves[0].items():
        root[c] = to | _MARK
    table = np.tile(root, (len(moves), 1))
    for state, own in enumerate(moves):
        for c, to in own.items():
            table[state, c] = to
    return table


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32), np.cumsum([0] + [len(t) for t in texts])


class Model:
    """Automata by language over UTF-8 bytes, and the codes of bytes in each: 0 for
    those that the labelled text lacks."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        # Letters in lower case; everything else is a space.
        self.letters = np.full(0x110000, 32, np.uint32)
        for c in filter(str.isalpha, map(chr, range(0x110000))):
            self.letters[ord(c)] = ord(c.lower() if len(c.lower()) == 1 else c)
        self.codes, self.tables = [], []
        for k in self.languages:
            data, _ = self._letter_bytes([" ".join(samples[k])])
            own = np.unique(data)
            codes = np.zeros(256, np.int32)
            codes[own] = np.arange(1, len(own) + 1)
            self.codes.append(codes)
            self.tables.append(_automaton(codes[data].tolist(), len(own) + 1))

    def _letter_bytes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The letters of all texts in UTF-8, with one space for what is between them,
        and where each text begins."""
        points, offsets = _code_points(texts)
        points = self.letters[points]
        kept = np.ones(len(points), bool)
        kept[1:] = (points[1:] != 32) | (points[:-1] != 32)
        points, offsets = points[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]
        widths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        data = points.tobytes().decode("utf-32-le").encode()
        return np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(widths)])[offsets]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per byte: a row per text, a column per language."""
        data, offsets = self._letter_bytes(texts)
        sizes = np.diff(offsets)
        n_pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), n_pieces)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
        starts = offsets[owner] + within * PIECE
        lengths = np.minimum(PIECE, offsets[owner + 1] - starts)
        by_length = np.argsort(-lengths, kind="stable")
        starts, owner, lengths = starts[by_length], owner[by_length], lengths[by_length]
        still = np.searchsorted(-lengths, -np.arange(PIECE), "left")
        states = [np.zeros(len(starts), np.int32) for _ in self.tables]
        counts = [np.ones(len(starts), np.int32) for _ in self.tables]
        for i in range(PIECE):
            n = still[i]
            if not n:
                break
            byte = data[starts[:n] + i]
            for table, codes, state, count in zip(self.tables, self.codes, states, counts):
                to = table[state[:n], codes[byte]]
                count[:n] += to >> 30
                state[:n] = to & (_MARK - 1)
        total = np.stack([np.bincount(owner, c, len(texts)) for c in counts], 1)
        return total / np.maximum(sizes, 1)[:, None]


def learn(labelled: DataFrame, letters: int = LETTERS) -> Model:
    """A model from rows (text, lang).  The sample is a part of each of the distinct
    texts with the smallest hashes, from a place that the hash gives; where a
    language has few texts, the parts are longer."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("order"))
    # Spark cuts each language down to so many hashes in every task before the shuffle.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    chosen = rows.select("lang", "order").distinct().withColumn("place", place).where(F.col("place") <= letters // PER_TEXT)
    size = F.ceil(letters / F.count("*").over(Window.partitionBy("lang"))).cast("int")
    texts = rows.join(F.broadcast(chosen.select("lang", "order", size.alias("size"))), ["lang", "order"])
    start = F.pmod("order", F.greatest(F.length("text") - F.col("size"), F.lit(0)) + 1).cast("int") + 1
    parts = texts.groupBy("lang", "order").agg(F.min(F.substring("text", start, F.col("size"))).alias("part"))
    best = parts.groupBy("lang").agg(F.array_sort(F.collect_list("part")).alias("texts"))
    return Model({r["lang"]: r["texts"] for r in best.collect()})


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Adds lang_pred and score to rows whose text is in column ``text``.  The
    score is how many phrases fewer the language needs than the next best,
    as a share."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in docs.columns if c != "text"]

    def read(batches):
        model = shared.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text"))
            for at in range(0, max(1, batch.num_rows), 2000):
                texts = [t if t and _LETTER.search(t) else "" for t in column.slice(at, 2000).to_pylist()]
                names, scores = ["und"] * len(texts), np.zeros(len(texts))
                if model.languages and any(texts):
                    rates = model.phrases(texts)
                    best = rates.argmin(1)
                    least = rates.min(1)
                    rates[np.arange(len(texts)), best] = np.inf if len(model.languages) > 1 else 1
                    scores = np.clip(1 - least / np.maximum(rates.min(1), 1e-9), 0, 1)
                    names = [model.languages[b] if t else "und" for b, t in zip(best, texts)]
                    scores = np.where([bool(t) for t in texts], scores, 0.0)
                part = batch.select(keep).slice(at, 2000)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)], [*keep, "lang_pred", "score"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.mapInArrow(read, f"{schema}, lang_pred string, score double")


def held_out():
    """A fifth of the documents, chosen by their id, never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn(docs.where(~F.coalesce(held_out(), F.lit(False))))
    return predict(docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text"), model)

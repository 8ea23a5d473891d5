"""Language identification by cross-parsing against labelled text.

A suffix automaton of some text of each language knows every substring of it.
Reading a new text through it, a phrase goes on while the automaton can follow
and ends where it cannot, so phrases are longest matches with the labelled text.
Text of the same language needs few, long phrases; the language with the fewest
phrases, divided by what a text of its sample's size would need, wins.

All automata are flat transition tables, and many pieces of text are read at the
same time. A step reads half a byte of UTF-8, so that a row of the table has 16
places whatever the scripts, and no character is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.batches import text_groups

# Bounds of the labelled sample: documents of each language, and characters of
# each document.
SAMPLE_DOCUMENTS = 64
SAMPLE_CHARS = 600
# Texts are read in pieces of this many bytes; a phrase ends with its piece.
PIECE = 512
# Width of a table row: the values of half a byte, and what stands after the end of a piece.
WIDTH = 17
UNKNOWN = "und"
# A prediction replaces a stated language from this score on, in texts of so many
# characters: in shorter ones a single copied line can decide.
CLEAR_SCORE = 0.6
CLEAR_CHARS = 200


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of each state; state 0 is the start. Every substring of ``codes`` is a path."""
    moves: list[dict[int, int]] = [{}]
    longest, link = [0], [-1]
    last = 0
    for code in codes:
        state = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if longest[target] == longest[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return moves


def half_bytes(text: bytes) -> np.ndarray:
    """The upper and the lower half of each byte in turn, from 0 to 15."""
    raw = np.frombuffer(text, np.uint8)
    return np.stack((raw >> 4, raw & 15), axis=1).ravel()


@dataclass
class LanguageModel:
    """Automata of all languages in one table.

    ``table[state + code]`` is twice the next state, plus 1 if a phrase ends;
    states are multiples of the row width. Codes are half bytes; the last one
    stands after the end of a piece.
    """

    languages: list[str]
    starts: np.ndarray
    weights: np.ndarray
    table: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, list[str]]) -> LanguageModel:
        languages = sorted(samples)
        texts = {k: half_bytes("\n".join(samples[k]).lower().encode()) for k in languages}
        parts, starts, base = [], [], 0
        for language in languages:
            # Lower halves count from 16 here, so that no match is out of step with the bytes.
            codes = texts[language].astype(np.int64)
            codes[1::2] += 16
            moves = suffix_automaton(codes.tolist())
            # One start for each half of a byte.
            moves.append({c: t for c, t in moves[0].items() if c >= 16})
            moves[0] = {c: t for c, t in moves[0].items() if c < 16}
            begins = np.array([0, len(moves) - 1])
            rows = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
            codes = np.array([c for m in moves for c in m], np.int64)
            targets = np.array([t for m in moves for t in m.values()], np.int64)
            lower = np.zeros(len(moves), np.int64)
            lower[targets[codes < 16]] = lower[begins[1]] = 1
            # Where a state cannot follow, a phrase ends and the next one begins with the code.
            first = np.repeat(2 * (base + begins[::-1, None] * WIDTH) + 1, WIDTH, axis=1)
            for half, begin in enumerate(begins):
                own = rows == begin
                first[half, codes[own] & 15] = 2 * (base + targets[own] * WIDTH) + 1
            first[:, WIDTH - 1] = 2 * base
            part = first[lower]
            part[rows, codes & 15] = 2 * (base + targets * WIDTH)
            parts.append(part.ravel().astype(np.int32))
            starts.append(base)
            base += part.size
        # A text of n codes over a sample of m has about n / log m phrases.
        weights = np.array([log(len(texts[k]) + 2) for k in languages])
        return cls(languages, np.array(starts), weights, np.concatenate(parts) if parts else np.zeros(0, np.int32))

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrases of each text, for each language."""
        encoded = [t.lower().encode() for t in texts]
        pieces = np.array([-(-len(t) // PIECE) for t in encoded])
        codes = np.full(pieces.sum() * PIECE * 2, WIDTH - 1, np.int32)
        for at, t in zip(np.cumsum(pieces) - pieces, encoded, strict=True):
            codes[at * PIECE * 2 : (at * PIECE + len(t)) * 2] = half_bytes(t)
        state = np.repeat(self.starts[:, None], pieces.sum(), axis=1).astype(np.int32)
        ended = np.zeros(state.shape, np.int32)
        for step in np.ascontiguousarray(codes.reshape(-1, PIECE * 2).T):
            state = self.table[state + step]
            ended += state & 1
            state >>= 1
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, np.repeat(np.arange(len(texts)), pieces), ended.T + 1)
        return totals * self.weights

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text. The score is the runner-up's share of the phrases of the best two."""
        read = [i for i, t in enumerate(texts) if self.languages and has_letter(t)]
        out = [(UNKNOWN, 0.0)] * len(texts)
        if not read:
            return out
        phrases = self.phrases([texts[i] for i in read])
        best = phrases.argmin(axis=1)
        ordered = np.sort(phrases, axis=1)
        score = ordered[:, 1] / (ordered[:, 0] + ordered[:, 1]) if len(self.languages) > 1 else np.ones(len(read))
        for i, k, s in zip(read, best.tolist(), score.tolist(), strict=True):
            out[i] = (self.languages[k], s)
        return out

    def settle(self, texts: list[str | None], stated: list[str | None]) -> list[str | None]:
        """The stated language of each text, or the predicted one if none is stated or a clear prediction differs.

        ``und`` where a text has no letter. A model that knows no language leaves
        the others as they are; a stated language it does not know also stays.
        """
        out: list[str | None] = []
        for text, lang, (found, score) in zip(texts, stated, self.predict(texts), strict=True):
            lang = None if lang == UNKNOWN else lang
            clear = lang in self.languages and score >= CLEAR_SCORE and len(text or "") >= CLEAR_CHARS
            if not has_letter(text):
                lang = UNKNOWN
            elif self.languages and (lang is None or clear):
                lang = found
            out.append(lang)
        return out


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of every language in ``lang_col``.

    Fits on up to ``SAMPLE_DOCUMENTS`` documents a language, spread over the
    table by a hash of their id, and ``SAMPLE_CHARS`` characters of each. Rows
    without a language or text are left out. No rows give a model that knows no
    language and predicts ``und``.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where((F.col("lang") != UNKNOWN) & (F.length("text") > 0))
    key = F.xxhash64("id")
    chosen = rows.groupBy("lang", F.pmod(key, F.lit(SAMPLE_DOCUMENTS)).alias("slot")).agg(F.min(F.struct(key, "id")).alias("first"))
    ids = [r.id for r in chosen.select("first.id").collect()]
    samples: dict[str, list[str]] = {}
    # Sorted and distinct, as the automaton depends on the order.
    for r in sorted(set(rows.where(F.col("id").isin(ids)).select("lang", F.substring("text", 1, SAMPLE_CHARS)).collect())):
        samples.setdefault(r[0], []).append(r[1])
    return LanguageModel.fit(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row; ``und`` with score 0 where a text is null or has no letter.

    Ties go to the language that sorts first. Repeated rows give repeated
    results; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            found = shared.value.predict(batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array([k for k, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with ``lang_col`` filled in where it is null, corrected where a prediction is clear, and ``und`` where a text has no letter."""
    at, lang = docs.columns.index(text_col), docs.columns.index(lang_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, f"c{at}"):
            new = shared.value.settle(batch.column(at).to_pylist(), batch.column(lang).to_pylist())
            columns = [pa.array(new, pa.string()) if i == lang else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    # Inside, columns go by number, so that names may clash in any way.
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    return numbered.mapInArrow(run, numbered.schema).toDF(*docs.columns)


def held_out(id_col: str = "doc_id") -> F.Column:
    """True for the third of all ids that no model is fitted on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

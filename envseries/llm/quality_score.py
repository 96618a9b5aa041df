"""A quality score for every document from a factorisation machine over words, structure and metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm import factorisation
from envseries.llm.language import held_out
from envseries.llm.tables import in_arrow
from envseries.llm.text import SPACE, Texts, hashes, mapped, texts, words
from envseries.session import read_table

#: Words share so many features by their hash.
WORD_FEATURES = 1 << 15
#: Each statistic has one feature for each of so many steps.
STEPS = 16
#: The machine is fitted on at most so many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 10_000

DIGIT, UPPER, SYMBOL, STOP, NEWLINE, OTHER = (np.zeros(256, bool) for _ in range(6))
DIGIT[48:58] = UPPER[65:91] = OTHER[128:] = NEWLINE[10] = True
STOP[list(b".,;:!?")] = True
SYMBOL[33:127] = True
SYMBOL[[*range(48, 58), *range(65, 91), *range(97, 123), *b".,;:!?'\"()-"]] = False
#: Shares of a text, and numbers without a bound, which count by their logarithm.
SHARES = ["digits", "capitals", "symbols", "stops", "beyond_ascii", "different_words", "most_frequent_word"]
SIZES = ["words", "word_length", "line_length", "n_chars"]
FEATURES = WORD_FEATURES + STEPS * (len(SHARES) + len(SIZES))


def _features(block: Texts, n_chars: np.ndarray) -> factorisation.Rows:
    """Each row's hashed words, scaled to length 1 together, and one feature for each of its statistics."""
    data, found, rows = block.data, words(block), len(block)
    n = np.maximum(np.diff(found.first), 1)

    def per_row(marks: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(marks[data], out=total[1:])
        return np.diff(total[block.offsets])

    word = (hashes(data, found.start, found.end) % np.uint64(WORD_FEATURES)).astype(np.int64)
    key, count = np.unique(found.row * WORD_FEATURES + word, return_counts=True)
    row, word = key // WORD_FEATURES, key % WORD_FEATURES
    value = np.log1p(count)
    value /= np.sqrt(np.bincount(row, value**2, rows))[row]
    most = np.zeros(rows)
    np.maximum.at(most, row, count)
    solid = np.maximum(per_row(~SPACE), 1)
    shares = [*(per_row(kind) / solid for kind in (DIGIT, UPPER, SYMBOL, STOP, OTHER)), np.bincount(row, minlength=rows) / n, most / n]
    sizes = [np.diff(found.first), solid / n, solid / (per_row(NEWLINE) + 1), n_chars]
    steps = np.stack([*(np.sqrt(s) * STEPS for s in shares), *(np.log2(1 + s) for s in sizes)], 1).astype(np.int64).clip(0, STEPS - 1)
    steps += WORD_FEATURES + STEPS * np.arange(steps.shape[1])
    row = np.concatenate([row, np.repeat(np.arange(rows), steps.shape[1])])
    order = np.argsort(row, kind="stable")
    feature, value = np.concatenate([word, steps.ravel()]), np.concatenate([value, np.full(steps.size, 0.5)])
    return factorisation.Rows(feature[order], value[order].astype(np.float32), np.searchsorted(row[order], np.arange(rows + 1)))


def _inputs(docs: DataFrame) -> list:
    """What a score may depend on: the text, and its length as the table gives it (the text's own if it gives none)."""
    text = F.col("text").cast("string")
    given = F.col("n_chars").try_cast("long") if "n_chars" in docs.columns else F.lit(None)
    return [text.alias("text"), F.greatest(F.coalesce(given, F.length(text), F.lit(0)), F.lit(0)).cast("long").alias("n_chars")]


def fit_scorer(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> factorisation.Machine:
    """Fit the machine on up to ``training_rows`` documents whose ``quality`` is 0 or 1."""
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "good").limit(training_rows))
    schema = pa.schema([("good", pa.int64()), ("feature", pa.binary()), ("value", pa.binary())])

    def columns(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"feature": [], "value": []}
        for block in texts(batch.column(0)):
            rows = _features(block, batch.column(1).to_numpy()[block.first:block.first + len(block)])
            for c, x in (("feature", rows.feature.astype(np.int32)), ("value", rows.value)):
                out[c] += [x[a:b].tobytes() for a, b in zip(rows.first, rows.first[1:])]
        return out | {"good": batch.column(2)}

    known = docs.select("doc_id", *_inputs(docs)).join(F.broadcast(chosen), "doc_id").select("text", "n_chars", "good")
    table = known.transform(in_arrow, mapped(columns, schema), "good long, feature binary, value binary").toArrow()
    feature, value = (table[c].to_pylist() for c in ("feature", "value"))
    order = sorted(range(len(feature)), key=lambda i: feature[i])  # the same in every run
    first = np.concatenate([[0], np.cumsum([len(feature[i]) // 4 for i in order], dtype=np.int64)]).astype(np.int64)
    rows = factorisation.Rows(np.frombuffer(b"".join(feature[i] for i in order), np.int32), np.frombuffer(b"".join(value[i] for i in order), np.float32), first)
    return factorisation.fit(rows, table["good"].to_numpy()[np.array(order, np.int64)].astype(np.float32), FEATURES)


def score(docs: DataFrame, machine: factorisation.Machine) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (chance of good quality) and ``predicted`` (1 from 0.5 on) of every document.

    A null text counts as empty; an empty text is scored by its statistics alone.  Repeated rows are
    each scored, texts of any length whole; an empty table gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64())])

    def columns(batch: pa.RecordBatch) -> dict:
        n_chars = batch.column(3).to_numpy()
        found = [factorisation.probability(machine, _features(b, n_chars[b.first:b.first + len(b)])) for b in texts(batch.column(2))]
        return {"doc_id": batch.column(0), "held_out": batch.column(1), "score": np.concatenate(found)}

    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), *_inputs(docs))
            .transform(in_arrow, mapped(columns, schema), "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score the table ``documents`` with a machine that has learned from ``labels`` of documents not held out."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    return score(docs, fit_scorer(docs, labels.where(~held_out())))

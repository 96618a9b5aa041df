"""Quality rules for documents: fixed limits, then boosted trees over the document's statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm import trees
from envseries.llm.tables import in_arrow
from envseries.llm.text import SPACE, Texts, hashes, mapped, mix, shingles, texts, words
from envseries.session import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: The trees are fitted on at most so many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 20_000

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
DIGIT = np.zeros(256, bool)
DIGIT[list(b"0123456789")] = True
STOP = np.zeros(256, bool)
STOP[list(b".,;:!?")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, and whether quality may only rise (1) or only fall (-1) with it.
FEATURES = {
    "log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_lines_per_line": -1,
    "repeat_share": -1, "digits_per_char": 0, "stops_per_word": 0, "words_per_line": 0,
}


def _statistics(block: Texts) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each row, and the trees' features."""
    found, data, rows = words(block), block.data, len(block)
    n_words = np.diff(found.first)

    def per_row(marks: np.ndarray) -> np.ndarray:
        total = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return np.diff(total[block.offsets])

    chars = per_row(((data & 0xC0) != 0x80) & ~SPACE[data])
    symbols = per_row(SYMBOL[data])
    lines, repeated_lines = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    for i in range(rows):
        own = [x for x in data[block.offsets[i]:block.offsets[i + 1]].tobytes().split(b"\n") if x and not x.isspace()]
        lines[i], repeated_lines[i] = len(own), len(own) - len(set(own))
    repeats = np.bincount(found.row[_repeated(found, hashes(data, found.start, found.end))], minlength=rows)
    counts = dict(zip(COUNTS, (n_words, chars, symbols, repeated_lines, repeats)))
    some, some_lines = np.maximum(n_words, 1), np.maximum(lines, 1)
    features = np.stack([
        np.log1p(n_words), chars / some, symbols / some, repeated_lines / some_lines, repeats / some,
        per_row(DIGIT[data]) / np.maximum(chars, 1), per_row(STOP[data]) / some, n_words / some_lines,
    ], 1)
    return counts, features


def _repeated(found, word_hashes: np.ndarray) -> np.ndarray:
    """Marks the words that lie in a window found at least twice in their row."""
    n = len(word_hashes)
    covered = np.zeros(n + 1, np.int64)
    inside = np.flatnonzero(found.row[:max(0, n - WINDOW + 1)] == found.row[WINDOW - 1:])
    keys = shingles(word_hashes, WINDOW)[inside] ^ mix(found.row[inside].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = inside[twice]
    covered[starts] += 1
    covered[starts + WINDOW] -= 1
    return np.cumsum(covered[:-1]) > 0


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the five counts and an array ``features`` for every document."""
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("features", pa.list_(pa.float64()))])

    def columns(batch: pa.RecordBatch) -> dict:
        parts = [_statistics(block) for block in texts(batch.column(1))]
        features = np.concatenate([p[1] for p in parts])
        return {"doc_id": batch.column(0), "features": list(features)} | {c: np.concatenate([p[0][c] for p in parts]) for c in COUNTS}

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).transform(in_arrow,
        mapped(columns, schema), f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, features array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> trees.Forest:
    """Fit the trees on up to ``training_rows`` documents with a 0/1 ``quality`` label."""
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "good").limit(training_rows))
    own = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = document_statistics(own).select("doc_id", "features").join(F.broadcast(chosen), "doc_id").select("features", "good").toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return trees.fit(x, rows["good"].to_numpy(float), np.array(list(FEATURES.values())))


def judge(docs: DataFrame, forest: trees.Forest, least: float = 0.5) -> DataFrame:
    """Statistics, verdict and score of every document.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated 8-word windows.  ``kept``:
    not so, and the trees give at least ``least``.  A null text counts as empty and fails; repeated
    rows are each judged; an empty table gives an empty result.
    """
    def score(features: pa.RecordBatch) -> dict:
        x = np.array(features.column("features").values).reshape(-1, len(FEATURES))
        return {c: features.column(c) for c in ["doc_id", *COUNTS]} | {"score": forest.probability(x)}

    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("score", pa.float64())])
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")
    return (document_statistics(docs)
            .transform(in_arrow, mapped(score, schema), f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, score double")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))
            .select("doc_id", *COUNTS, "base_failed", "kept", "score"))


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Judge the table ``documents`` with trees fitted on the table ``labels``."""
    docs = read_table(spark, base, "documents")
    return judge(docs, fit_quality(docs, read_table(spark, base, "labels")))

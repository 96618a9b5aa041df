"""The language of every document, from word labels that may switch within a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm import crf
from envseries.llm.tables import in_arrow
from envseries.llm.text import Texts, mapped, texts, words
from envseries.session import read_table

UNDETERMINED = "und"
#: The field is fitted on at most so many labelled documents, chosen by a hash of their id, each of
#: at most so many characters.
TRAINING_ROWS = 2_000
TRAINING_CHARS = 20_000

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def held_out() -> Column:
    """Marks the third of all documents that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_language(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> crf.Field:
    """Learn from ``text`` and ``lang`` of documents that are not held out."""
    place = F.xxhash64("doc_id").alias("place")
    usable = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") <= TRAINING_CHARS)).select(place, "text", "lang")
    # The last place first, so that tasks send no more texts to the driver than it keeps.
    last = usable.select("place").orderBy("place").limit(training_rows).agg(F.max("place")).first()[0]
    rows = usable.where(F.col("place") <= F.lit(last)).orderBy("place", "text", "lang").limit(training_rows).collect()
    return crf.fit([r["text"] for r in rows], [r["lang"] for r in rows])


def _has_letter(block: Texts, row: int) -> bool:
    return any(c.isalpha() for c in block.data[block.offsets[row]:block.offsets[row + 1]].tobytes().decode())


def _word_chances(block: Texts, field: crf.Field):
    """The block's words with a letter or a character beyond ASCII, and their labels' chances."""
    found = words(block)
    marks = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(LETTER[block.data], out=marks[1:])
    return found, marks[found.end] > marks[found.start], crf.label_chances(block, found, field)


def _predict(block: Texts, field: crf.Field) -> tuple[list[str], np.ndarray]:
    found, lettered, chance = _word_chances(block, field)
    share = np.stack([np.bincount(found.row[lettered], c[lettered], len(block)) for c in chance.T], 1)
    total = share.sum(1)
    best = share.argmax(1)
    score = share[np.arange(len(block)), best] / np.maximum(total, 1e-300)
    plain = np.zeros(len(block), bool)
    ascii_letter = LETTER.copy()
    ascii_letter[128:] = False
    marks = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(ascii_letter[block.data], out=marks[1:])
    plain = np.diff(marks[block.offsets]) > 0
    known = np.array([p or (t > 0 and _has_letter(block, i)) for i, (p, t) in enumerate(zip(plain, total))], bool)
    return [field.labels[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, np.clip(score, 0, 1), 0.0)


def identify(docs: DataFrame, field: crf.Field) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (the language's share of the words) of every document.

    A null text, one without letters, or a field that has learned no language gives ``und`` and 0.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def columns(batch: pa.RecordBatch) -> dict:
        ids = {"doc_id": batch.column(0), "held_out": batch.column(1)}
        if not field.labels:
            return ids | {"lang_pred": [UNDETERMINED] * batch.num_rows, "score": np.zeros(batch.num_rows)}
        found = [_predict(block, field) for block in texts(batch.column(2))]
        return ids | {"lang_pred": [x for f in found for x in f[0]], "score": np.concatenate([f[1] for f in found])}

    return docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string")).transform(in_arrow,
        mapped(columns, schema), "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame, field: crf.Field) -> DataFrame:
    """The rows of ``docs`` whose text has a letter; a null ``lang`` becomes the language identified.

    Texts of several languages stay.  If the field has learned no language, ``lang`` stays null.
    """
    place, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches):
        for batch in batches:
            found: list[str | None] = []
            for block in texts(batch.column(place)):
                found += _predict(block, field)[0] if field.labels else [None if _has_letter(block, i) else UNDETERMINED for i in range(len(block))]
            kept = [x != UNDETERMINED for x in found]
            if any(kept):
                known = pc.coalesce(batch.column(lang), pa.array(found, batch.schema.field(lang).type))
                yield batch.set_column(lang, batch.schema.field(lang), known).filter(pa.array(kept, pa.bool_()))

    return docs.transform(in_arrow, run, docs.schema)


def language_runs(docs: DataFrame, field: crf.Field) -> DataFrame:
    """The stretches of one language within each text: ``doc_id``, ``first_word``, ``n_words``, ``lang``.

    Words count from 0.  Texts without words have no stretch.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("lang", pa.string())])

    def columns(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {f.name: [] for f in schema}
        for block in texts(batch.column(1)) if field.labels else []:
            found, _, chance = _word_chances(block, field)
            best = chance.argmax(1)
            start = np.flatnonzero((np.diff(found.row, prepend=-1) != 0) | (np.diff(best, prepend=-1) != 0))
            out["doc_id"] += batch.column(0).take(pa.array(found.row[start] + block.first)).to_pylist()
            out["first_word"] += (start - found.first[found.row[start]]).tolist()
            out["n_words"] += np.diff(np.append(start, len(best))).tolist()
            out["lang"] += [field.labels[k] for k in best[start]]
        return out

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).transform(in_arrow,
        mapped(columns, schema), "doc_id long, first_word long, n_words long, lang string")


def identify_documents(spark: SparkSession, base: str) -> DataFrame:
    """Identify the language of every row of the table ``documents``."""
    docs = read_table(spark, base, "documents")
    return identify(docs, fit_language(docs))

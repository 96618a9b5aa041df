"""Tokens of whole texts under a public tokenizer, or only their counts."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.tables import in_arrow
from envseries.llm.text import Texts, hashes, mapped, texts, words
from envseries.session import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Texts are encoded in batches of about so many bytes.
BATCH_BYTES = 2 << 20
#: A task remembers the counts of at most so many different pieces, then starts afresh.
REMEMBERED = 1_000_000

STOPS = ".,;:!?"
STOP = np.zeros(256, bool)
STOP[list(STOPS.encode())] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


def _ends_safely(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether a token always ends at ``end`` if white space follows."""
    last = data[end - 1]
    return ((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & (data[np.maximum(end - 2, 0)] == 0xC3))


def _pieces(block: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where a byte-level tokenizer always ends a token.

    That is before white space after a solid character, and between an ASCII letter and a stop.  The
    solid character must be ASCII or a Latin letter (lead byte 0xC3), as others may be white space to
    the tokenizer; such a piece goes on.  Returns start, end and row.
    """
    data, found = block.data, words(block)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = STOP[data[1:]] & LETTER[data[:-1]]
    cut[block.offsets] = cut[found.end[_ends_safely(data, found.end)]] = True
    cuts = np.flatnonzero(cut)
    start, end = cuts[:-1], cuts[1:]
    return start, end, np.searchsorted(block.offsets, start, "right") - 1


def _splits_at_spaces(settings: dict) -> bool:
    step = settings.get("pre_tokenizer") or {}
    return (step.get("type") == "ByteLevel" and not step.get("add_prefix_space") and step.get("use_regex", True)
            and not settings.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or any(c.isspace() or c in STOPS for c in t["content"]) for t in settings.get("added_tokens", [])))


def _json_tokenizer(content: bytes) -> tuple[Callable[[list[str]], list[list[int]]], bool]:
    """A function from texts to their token ids, and whether ``_pieces`` may cut the texts for it."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return lambda parts: [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)], _splits_at_spaces(json.loads(content))


def _by_piece(block: Texts, known: dict, encoded: Callable[[list[str]], list]) -> tuple[list, np.ndarray, np.ndarray]:
    """What ``encoded`` gives for each different piece of the block; which of them each piece is, and its row."""
    start, end, row = _pieces(block)
    distinct, first, place = np.unique(hashes(block.data, start, end), return_index=True, return_inverse=True)
    if len(known) > REMEMBERED:
        known.clear()
    keys, whole = distinct.tolist(), block.data.tobytes()
    new = [i for i, key in enumerate(keys) if key not in known]
    known.update(zip((keys[i] for i in new), encoded([whole[start[first[i]]:end[first[i]]].decode() for i in new])))
    return [known[key] for key in keys], place, row


def _json_counter(content: bytes) -> Callable[[Texts], np.ndarray]:
    encode, in_pieces = _json_tokenizer(content)
    known: dict[int, int] = {}

    def lengths(parts: list[str]) -> list[int]:
        return [len(ids) for ids in encode(parts)]

    def count(block: Texts) -> np.ndarray:
        found, place, row = _by_piece(block, known, lengths)
        return np.bincount(row, np.array(found, float)[place], len(block)).astype(np.int64)

    def count_whole(block: Texts) -> np.ndarray:
        return np.array(lengths(_strings(block)), np.int64)

    return count if in_pieces else count_whole


def _model_counter(content: bytes) -> Callable[[Texts], np.ndarray]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    return lambda block: np.array([len(x) for x in model.encode(_strings(block), num_threads=1)], np.int64)


def _strings(block: Texts) -> list[str]:
    whole = block.data.tobytes()
    return [whole[a:b].decode() for a, b in zip(block.offsets[:-1], block.offsets[1:])]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every document.

    ``tokenizer`` is a ``.json`` file (tokenizers) or a ``.model`` file (sentencepiece) that the
    driver reads; its few megabytes travel with the tasks.  Special strings inside a text count as
    that library has it by default; none is added.  A null text counts as empty; repeated rows are
    each counted.
    """
    with open(tokenizer, "rb") as f:
        content = f.read()
    make = _model_counter if tokenizer.endswith(".model") else _json_counter
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches):
        count = make(content)

        def columns(batch: pa.RecordBatch) -> dict:
            blocks = list(texts(batch.column(1), BATCH_BYTES))
            return {"doc_id": batch.column(0), "n_bytes": np.concatenate([np.diff(b.offsets) for b in blocks]),
                    "n_tokens": np.concatenate([count(b) for b in blocks])}

        yield from mapped(columns, schema)(batches)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .transform(in_arrow, run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def count_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Count the tokens of the table ``documents``."""
    return count_tokens(read_table(spark, base, "documents"), default_tokenizer())

"""Personal data: found by its form, then by what the corpus shows to give it away.

Addresses and numbers of a known form are the protected entities.  A term close to an entity in
several different contexts may reveal it even where the entity itself is gone, such as a name beside
an e-mail address.  How strongly is the pointwise mutual information of term and entity, as a share
of the entity's own information: 1 if the term occurs with that entity only.  Where the two met in few
contexts, the term's company with all entities of that kind counts as well.  Such a term is marked
wherever it stands in the corpus.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.tables import MARKS, bitmap, in_arrow, split_by_ids, stored
from envseries.llm.text import LOWER, Texts, Words, hashes, mapped, texts, words
from envseries.session import read_table

KINDS = ("email", "ip", "card", "phone")
#: Words on each side of an entity that count as near it.
NEAR_WORDS = 6
#: An estimate from n different contexts weighs n / (n + PRIOR_CONTEXTS); copies of one text are one context.
PRIOR_CONTEXTS = 1
#: A task counts about so many different terms before it passes them on.
COUNTED_TERMS = 1_000_000
#: From this disclosure on a term is generalised, and from the second on removed.
GENERALISE, REMOVE = 0.8, 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number starts where its digits start: a later start in the same digits would end the same way.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = ".,;:!?()[]{}\"'|<>#*$%&"
_ON_EDGE = np.zeros(256, bool)
_ON_EDGE[list(_EDGE.encode())] = True
_SUSPECT = np.zeros(256, bool)
_SUSPECT[list(b"@0123456789")] = True

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost first: the longest local part before an ``@`` that a domain follows."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in found.split("."))
    digits = _NOT_DIGIT.sub("", found)
    return 14 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all personal data of a known form, by start, then by kind."""
    found = [(a, b, 0) for a, b in emails(text)]
    for k, (kind, pattern) in enumerate((("ip", _IP), ("card", _CARD), ("phone", _PHONE)), 1):
        found += [(m.start(), m.end(), k) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def _hash(text: str) -> int:
    raw = np.frombuffer(text.encode(), np.uint8)
    return int(hashes(LOWER[raw], np.array([0]), np.array([len(raw)])).view(np.int64)[0])


def _before(text: str, end: int) -> list[tuple[int, int]]:
    """The last ``NEAR_WORDS`` words before ``end``, however long they are."""
    reach = 40 * NEAR_WORDS
    while True:
        found = [m.span() for m in _WORD.finditer(text, max(0, end - reach), end)]
        if reach >= end or len(found) > NEAR_WORDS:
            return found[-NEAR_WORDS:]
        reach *= 4


def _neighbours(text: str, spans: list[tuple[int, int, str]]) -> list[dict]:
    """Terms near each entity; ``context`` stands for the words around the entity.

    The last three fields are 1 where the text first names the entity, the entity with the term, and
    any entity of the kind with the term, so that their sums count documents.
    """
    out, seen = [], set()

    def new(*what: object) -> int:
        before = len(seen)
        seen.add(what)
        return len(seen) - before

    for a, b, kind in spans:
        around = _before(text, a) + [m.span() for m in itertools.islice(_WORD.finditer(text, b), NEAR_WORDS)]
        context, entity = _hash(" ".join(text[x:y] for x, y in around)), _hash(text[a:b])
        for x, y in around:
            term = text[x:y].strip(_EDGE)
            start = x + text[x:y].find(term)
            if any(c.isalpha() for c in term) and not any(start < e and s < start + len(term) for s, e, _ in spans):
                key = _hash(term)
                out.append({"kind": KINDS.index(kind), "entity": entity, "context": context, "term": key, "with_entity": new(kind, entity),
                            "together": new(kind, entity, key), "beside": new(kind, "any", key)})
    return out


NEAR = ("kind", "entity", "context", "term", "with_entity", "together", "beside")


def _suspects(block: Texts) -> Iterator[tuple[int, str]]:
    """Row and text where an ``@`` or a digit stands; no other text holds an entity."""
    marked = np.unique(np.searchsorted(block.offsets, np.flatnonzero(_SUSPECT[block.data]), "right") - 1)
    for i in marked.tolist():
        yield block.first + i, block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode()


def find_entities(docs: DataFrame) -> DataFrame:
    """Per document: its ``digest``, the count of each kind, the ``base`` spans as text, and the terms ``near`` them."""
    item = pa.struct([(n, pa.int64()) for n in NEAR])
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.string()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base", pa.string()), ("near", pa.list_(item))])

    def columns(batch: pa.RecordBatch) -> dict:
        counts, base, near = np.zeros((len(KINDS), batch.num_rows), np.int64), [""] * batch.num_rows, [[]] * batch.num_rows
        for block in texts(batch.column(1)):
            for row, text in _suspects(block):
                if spans := entities(text):
                    for _, _, kind in spans:
                        counts[KINDS.index(kind), row] += 1
                    base[row] = ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
                    near[row] = _neighbours(text, spans)
        return {"doc_id": batch.column(0), "digest": batch.column(2), "base": base, "near": near} | {f"n_{k}": c for k, c in zip(KINDS, counts)}

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _digest()).transform(in_arrow,
        mapped(columns, schema), f"doc_id long, digest string, {', '.join(f'n_{k} long' for k in KINDS)}, base string, near array<struct<{', '.join(f'{n}: long' for n in NEAR)}>>")


def _digest() -> Column:
    """Tells texts apart that share a ``doc_id`` or have none."""
    return F.md5(F.col("text").cast("string").cast("binary")).alias("digest")


def _spots(terms: DataFrame) -> np.ndarray:
    """A bitmap of the column ``term``, to pass over most other words before a join."""
    return bitmap(terms.select((F.pmod("term", F.lit(MARKS)) + 1).alias("spot")))


def _marked_terms(block: Texts, marks: np.ndarray) -> tuple[np.ndarray, Words]:
    """Hash and place of the block's terms (words without stops at their edges) that the bitmap may hold."""
    own = words(block)
    start, end = own.start.copy(), own.end.copy()
    while len(on := np.flatnonzero((start < end) & _ON_EDGE[block.data[np.minimum(start, len(block.data) - 1)]])):
        start[on] += 1
    while len(on := np.flatnonzero((start < end) & _ON_EDGE[block.data[end - 1]])):
        end[on] -= 1
    keys = hashes(LOWER[block.data], start, end)
    at = (keys & np.uint64(MARKS - 1)).astype(np.int64)
    some = np.flatnonzero((marks[at >> 3] >> (at & 7)) & 1)
    return keys[some], Words(start[some], end[some], own.row[some], own.first)


def term_frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many documents each of the ``terms`` (by hash) occurs, over all whole texts; tasks count before they shuffle.

    Some other terms may be among them.
    """
    schema, marks = pa.schema([("term", pa.int64()), ("n", pa.int64())]), _spots(terms)

    def counted(terms: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, place = np.unique(terms, return_inverse=True)
        return distinct, np.bincount(place, n, len(distinct)).astype(np.int64)

    def run(batches):
        terms, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            found = []
            for block in texts(batch.column(0)):
                keys, own = _marked_terms(block, marks)
                order = np.lexsort((own.row, keys))
                keys, rows = keys[order], own.row[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
                found.append(keys[new])
            new = np.concatenate([np.zeros(0, np.uint64), *found])
            terms, n = counted(np.concatenate([terms, new]), np.concatenate([n, np.ones(len(new), np.int64)]))
            if len(terms) > COUNTED_TERMS:
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], schema=schema)
                terms, n = terms[:0], n[:0]
        if len(terms):
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], schema=schema)

    return docs.select(F.col("text").cast("string")).transform(in_arrow, run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of the ``terms`` (``term``, ``kind``) in the texts: ``doc_id``, ``digest`` and the list ``terms``."""
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.string()), *((n, pa.int64()) for n in ("term", "start", "end"))])
    marks = _spots(terms)

    def columns(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {n: [np.zeros(0, np.int64)] for n in ("row", "term", "start", "end")}
        for block in texts(batch.column(1)):
            keys, own = _marked_terms(block, marks)
            if len(keys):
                # Code points before each byte.
                points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                first = points[block.offsets[own.row]]
                for name, x in (("row", own.row + block.first), ("term", keys.view(np.int64)), ("start", points[own.start] - first), ("end", points[own.end] - first)):
                    out[name].append(x)
        found = {name: np.concatenate(x) for name, x in out.items()}
        row = pa.array(found.pop("row"))
        return found | {"doc_id": batch.column(0).take(row), "digest": batch.column(2).take(row)}

    places = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _digest()).transform(in_arrow,
        mapped(columns, schema), "doc_id long, digest string, term long, start long, end long")
    # Repeated rows give the same places.
    return places.join(terms, "term").groupBy("doc_id", "digest").agg(F.collect_set(F.struct("start", "end", "kind")).alias("terms"))


def _told(share: Column, known: Column) -> Column:
    """How much of the information in a fact true of a part ``known`` of all documents a term gives, if it is true of a ``share`` of the term's."""
    return F.when(known < 1, F.greatest(F.lit(0.0), 1 - F.log(share) / F.log(known))).otherwise(0.0)


def _weight(contexts: str) -> Column:
    return F.col(contexts) / (F.col(contexts) + PRIOR_CONTEXTS)


def telling_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Each ``term`` that gives an entity away, and its ``kind``: whether it is generalised or removed."""
    near = found.select(F.explode("near").alias("near")).select("near.*")
    counts = found.agg(F.count("*"), *(F.count_if(F.col(f"n_{k}") > 0) for k in KINDS)).first()
    total = float(max(2, counts[0]))
    entity = near.groupBy("kind", "entity").agg(F.sum("with_entity").alias("with_entity"))
    # A frequent term meets many entities, but in few different numbers.
    pairs = (near.groupBy("kind", "entity", "term").agg(F.count_distinct("context").alias("contexts"), F.sum("together").alias("together"))
             .join(entity, ["kind", "entity"]).select("kind", "term", "contexts", "together", "with_entity").distinct())
    company = near.groupBy("kind", "term").agg(F.count_distinct("context").alias("all_contexts"), F.sum("beside").alias("beside"))
    with_kind = F.array(*(F.lit(n / total) for n in counts[1:]))[F.col("kind").cast("int")]

    def disclosure(n: Column) -> Column:
        own = _told(F.col("together") / n, F.col("with_entity") / total)
        general = _weight("all_contexts") * _told(F.col("beside") / n, with_kind)
        return _weight("contexts") * own + (1 - _weight("contexts")) * general

    # A term is in at least the documents that have it beside an entity.  Most would not tell enough
    # even if it were in no others, so they needn't be counted.
    possible = stored(pairs.join(company, ["kind", "term"]).where(disclosure(F.col("beside")) >= GENERALISE), "possible-terms")
    return (possible.join(term_frequencies(docs, possible), "term")
            .groupBy("term").agg(F.max(disclosure(F.greatest("n", "beside"))).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALISE)
            .select("term", F.when(F.col("disclosure") >= REMOVE, "remove").otherwise("generalise").alias("kind")))


def find_private(docs: DataFrame) -> DataFrame:
    """Personal data in every document: ``doc_id``, the count of each kind, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` in code points by start; ``base_sha256`` is the digest of the
    list without the terms, which are of the kinds ``generalise`` and ``remove``.  A null text counts
    as empty; repeated rows get the same spans.
    """
    found = stored(find_entities(docs), "entities")
    places = occurrences(docs, stored(telling_terms(found, docs), "telling-terms")).withColumnsRenamed({"doc_id": "own_id", "digest": "own"})
    return found.join(places, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own")), "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), _merged(F.col("base"), F.col("terms")).alias("spans"))


def _merged(base: Column, terms: Column) -> Column:
    """All spans as one text: those of a known form in their order, terms among them by start."""
    known = F.transform(F.filter(F.split(base, ","), lambda s: s != ""), lambda s, i: F.struct(
        F.split_part(s, F.lit(":"), F.lit(2)).cast("long").alias("start"), i.cast("long").alias("place"), s.alias("span")))
    more = F.transform(F.coalesce(terms, F.array().cast("array<struct<start: long, end: long, kind: string>>")), lambda t: F.struct(
        t["start"].alias("start"), F.lit(1 << 40).alias("place"), F.concat_ws(":", t["kind"], t["start"], t["end"]).alias("span")))
    return F.array_join(F.transform(F.array_sort(F.concat(known, more)), lambda s: s["span"]), ",")


#: What stands in the text for a span of each kind.
INSTEAD = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "generalise": "[TERM]", "remove": ""}


def _cleaned(text: str, terms: list[dict]) -> str:
    """The text with entities and ``terms`` replaced; of overlapping spans the first stands for all."""
    out, at = [], 0
    for a, b, kind in sorted(entities(text) + [(t["start"], t["end"], t["kind"]) for t in terms], key=lambda s: s[0]):
        if a >= at:
            out += [text[at:a], INSTEAD[kind]]
        at = max(at, b)
    return "".join([*out, text[at:]])


def _clean_column(column: pa.Array, terms: dict[int, list[dict]]) -> pa.Array:
    """All texts cleaned; ``terms`` holds the places of telling terms by row."""
    new = {row: _cleaned(text, []) for block in texts(column) for row, text in _suspects(block) if row not in terms}
    new |= {row: _cleaned(column[row].as_py(), places) for row, places in terms.items()}
    changed = np.zeros(len(column), bool)
    changed[list(new)] = True
    return pc.replace_with_mask(column, pa.array(changed), pa.array([new[row] for row in sorted(new)], column.type))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and telling terms replaced in ``text``; other columns and rows stay.

    Only texts that hold any are changed.  A null text stays null.  Different texts may share a ``doc_id``.
    """
    found = stored(find_entities(docs), "entities")
    places = stored(occurrences(docs, stored(telling_terms(found, docs), "telling-terms")), "term-places")
    some, rest = split_by_ids(docs, places)
    packed = some.select("text", F.col("doc_id").cast("long").alias("own_id"), _digest().alias("own"), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"))
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            terms = {i: t for i, t in enumerate(batch.column(1).to_pylist()) if t}
            yield pa.RecordBatch.from_arrays([_clean_column(batch.column(0), terms), batch.column(2)], names=["text", "row"])

    def run_plain(batches):
        for batch in batches:
            yield batch.set_column(at, batch.schema.field(at), _clean_column(batch.column(at), {}))

    joined = packed.join(places, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("digest")), "left").select("text", "terms", "row")
    kind = packed.schema["row"].dataType.simpleString()
    changed = joined.transform(in_arrow, run, f"text string, row {kind}")
    return rest.transform(in_arrow, run_plain, docs.schema).union(changed.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)))


def find_private_documents(spark: SparkSession, base: str) -> DataFrame:
    """Find the personal data of the table ``documents``."""
    return find_private(read_table(spark, base, "documents"))

"""Training-data operators against plain Python, on small made-up rows that include odd ones."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from envseries.llm import crf, hnsw, language, mixing, near_text, near_vectors, packing, private, quality, sharding, tokens, trees, warc
from envseries.llm.components import components
from envseries.llm.text import hashes, texts, words
from envseries.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, size int, kept boolean"


def made_up(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts with near and exact copies, null, empty and very long ones, and invented personal data."""
    rng = random.Random(5)
    out = [made_up(rng, rng.randint(1, 200)) for _ in range(60)]
    for text in out[:20]:
        parts = text.split(" ")
        for _ in range(rng.randint(1, 5)):
            parts[rng.randrange(len(parts))] = "changed"
        out += [" ".join(parts), text.upper().replace("É", "é")]
    out += [None, "", " \n\t", "one", "one", "12 34", made_up(rng, 30_000), "same line\nsame line\n\n\nsame line", "# * | " * 30]
    out += [f"{made_up(rng, 5)} zeta{i % 3} q.r{i}@mail.example.org, 4111 1111 1111 1111 +1 (212) 555-0147 10.0.0.256 10.0.0.{i} end" for i in range(6)]
    return [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None, "é"]), 0, "clash", 1, None) for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_words_and_their_hashes(rows):
    found = []
    for block in texts(pa.array([r[1] for r in rows]), 1000):
        own = words(block)
        found += [(block.first + r, bytes(block.data[a:b]), h) for r, a, b, h in zip(own.row, own.start, own.end, hashes(block.data, own.start, own.end))]
    want = [(i, w.encode()) for i, r in enumerate(rows) for w in re.findall(WORD, r[1] or "")]
    assert [f[:2] for f in found] == want
    assert len({f[1] for f in found}) == len({f[2] for f in found}) == len({f[1:] for f in found})


def test_quality_counts(docs, rows):
    forest = trees.fit(np.zeros((0, len(quality.FEATURES))), np.zeros(0), np.zeros(len(quality.FEATURES)))
    for r in quality.judge(docs, forest).collect():
        text = rows[r.doc_id][1] or ""
        own, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        windows = [tuple(own[k:k + 8]) for k in range(len(own) - 7)]
        often = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert tuple(r)[1:6] == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(own) < 20 or 100 * len(covered) > 30 * len(own)) and r.kept <= (not r.base_failed)


def test_trees_follow_their_constraints_on_held_out_rows():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = (x[:, 0] - x[:, 1] + 0.3 * np.sin(20 * x[:, 2]) + 0.2 * rng.normal(size=4000) > 0).astype(float)
    forest = trees.fit(x[:3000], y[:3000], np.array([1, -1, 0]))
    assert ((forest.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.85
    grid = np.linspace(0, 1, 50)
    for column, sign in ((0, 1), (1, -1)):
        line = np.repeat(x[:1], 50, 0)
        line[:, column] = grid
        assert (sign * np.diff(forest.probability(line)) >= -1e-12).all()


def test_shards_fit_their_limit(spark, docs, rows):
    hot = spark.createDataFrame([(7, "x" * 900)] * 30, "doc_id long, text string")
    both = docs.select("doc_id", "text").union(hot)
    got = sharding.assign_shards(both, 5000).collect()
    assert len(got) == len(rows) + 30
    size, held = collections.Counter(), collections.Counter()
    for r in got:
        size[r.shard, r.page] += r.n_bytes
        held[r.shard, r.page] += 1
    assert all(b <= 5000 or held[s] == 1 for s, b in size.items())
    names = {s for s, _ in size}
    assert not any(a != b and b.startswith(a) for a in names for b in names)


def test_entities_match_plain_expressions():
    rng, bits = random.Random(2), ["a", "b@", "@", ".", "c.d", "1", "22", "-", "+", " ", "+1 (", "4111111111111111", "555", "255.", "é", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 16)))
        want = [(m.start(), m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
        assert [e for e in private.entities(text) if e[2] in ("email", "ip")] == sorted(want, key=lambda s: (s[0], s[2]))


def test_terms_that_give_an_address_away(spark):
    # Invented people: "Quill" is named only beside one address, "today" everywhere.
    text = [f"note {i} w{i} x{i} from Quill at quill@mail.example.org today" for i in range(5)] + [f"note {i} today" for i in range(60)] + [None]
    docs = spark.createDataFrame(list(enumerate(text)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in private.sanitise(docs).collect()}
    assert "Quill" not in clean[0] and clean[0].startswith("note 0 w0 x0 ") and clean[0].endswith(" [EMAIL] today")
    assert clean[9] == text[9] and clean[65] is None and len(clean) == len(text)


def test_telling_terms_are_marked_wherever_they_stand(spark):
    # An invented person, named beside the address and also far from it and without it.
    text = [f"é{i} w{i} Quill quill@mail.example.org today " + "note " * 300 + "(quill) left" for i in range(20)] + [f"note {i} today" for i in range(200)] + ["é: Quill, again"]
    got = {r.doc_id: r.spans for r in private.find_private(spark.createDataFrame(list(enumerate(text)), "doc_id long, text string")).collect()}
    at = text[3].index("quill) left")
    assert f"remove:{at}:{at + 5}" in got[3].split(",") and got[220] == "remove:3:8" and got[30] == ""


def test_terms_beside_rare_addresses(spark):
    # Invented people: Vexley's address occurs twice; Orla stands beside five addresses, each once; "seldom" beside one, once.
    text = [f"a{i} Vexley vex@mail.example.org today" for i in range(2)] + [f"b{i} Orla o{i}@mail.example.org today" for i in range(5)] + ["seldom x@mail.example.org today"]
    docs = spark.createDataFrame(list(enumerate(text)), "doc_id long, text string").union(spark.range(100, 20_100).selectExpr("id", "'note today'"))
    got = {r.doc_id: r.spans.split(",") for r in private.find_private(docs).where("doc_id < 100").collect()}
    assert got[0] == ["generalise:3:9", "email:10:30"] and got[2][0] == "generalise:3:7" and got[7] == ["email:7:25"]


def test_texts_that_share_an_id_are_cleaned_each_by_its_own_spans(spark):
    # Invented addresses; "Quill" is telling, as it stands beside one address only.
    text = ["first a@mail.example.org", "the second text b@mail.example.org end", "Quill left", None]
    data = [(i, t) for i in (None, 7) for t in text] + [(i, f"w{i} Quill q@mail.example.org") for i in range(100, 110)] + [(i, "note") for i in range(200, 400)]
    clean = private.sanitise(spark.createDataFrame(data, "doc_id long, text string")).where("doc_id is null or doc_id = 7").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in clean) == sorted((i, t) for i in (0, 7) for t in ("first [EMAIL]", "the second text [EMAIL] end", "[TERM] left", ""))


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingled(text):
        own = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(WORD, text or "")]
        return {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    sets, least = [shingled(r[1]) for r in rows], list(range(len(rows)))
    links = [(a, b) for a in least for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_text.near_duplicates(docs).collect()}
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in enumerate(sets)}
    assert near_text.without_near_duplicates(docs.union(docs)).count() == len(set(least))


def test_near_duplicates_without_ids(spark):
    rng = random.Random(12)
    one, two, three = (made_up(rng, 100) for _ in range(3))
    data = [(None, one), (None, one), (None, one + " end"), (None, two), (5, two + " end"), (6, three), (None, None), (None, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    got = near_text.near_duplicates(docs).collect()
    assert len(got) == len(data) and {r.component_id for r in got if r.kept and r.doc_id} == {5, 6} and sum(r.component_id == 5 for r in got) == 2
    left = [tuple(r) for r in near_text.without_near_duplicates(docs).collect()]
    assert len(left) == 5 and left.count((None, None)) == 2 and {(5, two + " end"), (6, three)} < set(left)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_token_counts_match_the_library(docs, rows):
    from tokenizers import Tokenizer

    rng, bits = random.Random(3), ["a", "The", " ", "  ", "\n", "　", " ", "é", "<|endoftext|>", "'s", "12", "...", "漢字", "\x85", "x."]
    path = tokens.default_tokenizer()
    library, count = Tokenizer.from_file(path), tokens._json_counter(open(path, "rb").read())
    made = ["".join(rng.choices(bits, k=rng.randint(0, 14))) for _ in range(5000)]
    assert np.concatenate([count(b) for b in texts(pa.array(made), 4000)]).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in made]
    for r in tokens.count_tokens(docs, path).collect():
        text = rows[r.doc_id][1] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(12, 16))
    v = [(centre[i % 12] + 0.1 * rng.normal(size=16)).tolist() for i in range(300)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], v[0], v[0]]
    data = [(i, x, i % 2 if i < 300 else 0, "clash") for i, x in enumerate(v + odd)] + [(999, v[0], None, "")]
    unit = {i: np.array(x) / np.linalg.norm(x) for i, x, label, _ in data if label is not None and (i < 300 or i > 304)}
    got = {r.vec_id: r.n_links for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int, n_links string")).collect()}
    label = {d[0]: d[2] for d in data}
    assert got == {i: sum(j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93 for j in unit) if i in unit else 0 for i in label}


def test_search_misses_no_rare_pair():
    # The graph's links are cut, so that a search reaches nothing but its entry.
    rng = np.random.default_rng(3)
    unit = rng.normal(size=(2000, 24)).astype(np.float32)
    unit[1500] = unit[3] + 0.01
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cut = hnsw.Graph(unit, [np.full((2000, 2 * hnsw.LINKS), -1)], 0)
    for own, queries in ((True, unit), (False, unit[1000:])):
        asked, found = near_vectors._search(cut, queries, 0.93, own)
        assert (1500 - 1000 * (not own), 3) in set(zip(asked.tolist(), found.tolist()))


def test_graph_search_recall():
    rng = np.random.default_rng(6)
    unit = (rng.normal(size=(40, 24))[rng.integers(40, size=3000)] + 0.3 * rng.normal(size=(3000, 24))).astype(np.float32)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    truth = unit[:300] @ unit.T >= 0.93
    asked, found = hnsw.within(hnsw.build(unit), unit[:300], 0.93, 32)
    assert truth[asked, found].all() and len(asked) >= 0.9 * truth.sum()


def test_mix_reaches_its_targets(spark):
    data = [(i, "w " * (1 + i % 9), "abc"[i % 7 % 3] if i % 11 else None) for i in range(6000)] + [(6000, None, "a")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    got = mixing.plan_mix(docs).collect()
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r.size
    assert len(got) == 6001 and abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] and target[s] <= 2 * size[s] for s in target)
    assert mixing.mix(docs).count() == sum(r.copies for r in got) and mixing.plan_mix(docs).exceptAll(mixing.plan_mix(docs)).isEmpty()


def test_packing_is_a_partition_of_all_tokens(spark):
    """Texts of one-token words, in groups of several bins each."""
    rng = random.Random(8)
    sizes = {i: rng.choice([0, 1, 500, 9000, 20000, rng.randint(1, 3000)]) for i in range(500)}
    texts_ = spark.createDataFrame([(i, " the" * n, i % 3) for i, n in sizes.items()], "doc_id long, text string, lang int").repartition(3)
    got = packing.pack_texts(texts_, tokens.default_tokenizer(), ("lang",), group_tokens=100_000).collect()
    total, bins = collections.Counter(), collections.defaultdict(list)
    for r in got:
        total[r.doc_id] += r.n_tokens
        assert r.lang == r.doc_id % 3 and len(r.tokens) == r.n_tokens
        if r.bin_id is not None:
            bins[r.bin_id, r.capacity].append((r.place, r.place + r.n_tokens))
    assert total == collections.Counter(sizes) and {r.doc_id for r in got} == set(sizes)
    assert len({b for b, _ in bins}) == len(bins) > 100
    for (_, capacity), spans in bins.items():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[-1][1] <= capacity
        assert capacity == min(c for c in packing.CAPACITIES if c >= spans[-1][1])


def first_fit(lengths, capacity):
    """Bins that plain first-fit needs, longest first."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, r in enumerate(rooms) if r >= n), None)
        if at is None:
            rooms.append(capacity)
            at = -1
        rooms[at] -= n
    return len(rooms)


def test_packing_against_a_plain_search():
    rng = np.random.default_rng(11)
    for _ in range(5):
        lengths = rng.integers(1, 3000, 300)
        bins, _, capacity = packing.pack(lengths)
        held = np.bincount(bins, lengths)
        assert (held <= capacity).all() and capacity.sum() <= 1.02 * 8192 * first_fit(lengths, 8192)
        one, _, same = packing.pack(lengths, (4096,))
        assert (same == 4096).all() and one.max() + 1 <= 1.02 * first_fit(lengths, 4096)


def test_packed_sequences_hold_the_tokens(docs, rows):
    from tokenizers import Tokenizer

    path = tokens.default_tokenizer()
    library, held = Tokenizer.from_file(path), collections.defaultdict(list)
    for r in corpus_pipeline.STAGES[-1][1](docs.sparkSession, docs, "").collect():
        assert r.n_tokens == len(r.tokens) and (r.bin_id is None) == (not r.tokens)
        held[r.doc_id].append((r.start, r.tokens))
    for i, text, *_ in rows:
        own = sorted(held.pop(i))
        assert [x for _, part in own for x in part] == library.encode(text or "", add_special_tokens=False).ids
        assert [start for start, _ in own] == [8192 * k for k in range(len(own))]
    assert not held


def test_language_of_switching_text(spark):
    # Two made-up languages over different letters.
    rng = random.Random(9)
    say = {"aa": lambda n: " ".join("".join(rng.choices("abcde", k=5)) for _ in range(n)), "zz": lambda n: " ".join("".join(rng.choices("vwxyz", k=5)) for _ in range(n))}
    field = crf.fit([say[k](60) for k in ("aa", "zz") * 30], ["aa", "zz"] * 30, steps=40, batch=50)
    docs = spark.createDataFrame([(1, say["aa"](30) + " " + say["zz"](10)), (2, say["zz"](400)), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, field).collect()} == {1: "aa", 2: "zz", 3: "und", 4: "und", 5: "und"}
    assert sorted(map(tuple, language.language_runs(docs.where("doc_id = 1"), field).collect())) == [(1, 0, 30, "aa"), (1, 30, 10, "zz")]


def test_language_stage_keeps_every_text_with_letters(spark):
    # Three made-up languages over different letters, none of which holds half of the mixed text.
    rng = random.Random(10)
    letters = {"aa": "abcde", "mm": "klmno", "zz": "vwxyz"}

    def say(lang, n):
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))

    field = crf.fit([say(k, 60) for k in letters] * 20, list(letters) * 20, steps=40, batch=50)
    data = [(1, " ".join([say("aa", 40), say("mm", 30), say("zz", 30)]), None), (2, say("zz", 9), "xx"), (3, None, "aa"), (4, "12 !", "aa"), (5, "é", None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in language.keep_identified(docs, field).collect()}
    assert set(got) == {1, 2, 5} and got[1] == "aa" and got[2] == "xx"
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.name_languages(spark, unlabelled, "").collect()} == {1, 2, 5}


def test_archives_return_every_page(spark):
    html = ["<p>a</p>", None, "<p>é</p>", "", "<p>a</p>", "x" * 50_000, "<p>a</p>"]
    pages = spark.createDataFrame([(9 - i, f"http://h.example/{i}\r\nx", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    manifest = warc.write_archives(pages, new_work_dir(spark, "archives"), range_pages=2, file_bytes=100)
    got = {r.page_id: r for r in warc.read_archives(manifest).collect()}
    first = {}
    for page, text in sorted((9 - i, h or "") for i, h in enumerate(html)):
        r, response = got[page], first.setdefault(text, page)
        assert (r.record_type, r.refers_to) == (("response", None) if response == page else ("revisit", response))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode() and r.payload_bytes == len(text.encode())
        assert r.record_type == "revisit" or bytes(r.payload) == text.encode()
    assert len(got) == len(html) and all(os.path.exists(r.path.removeprefix("file:")) for r in manifest.collect())


def test_every_stage_takes_odd_and_empty_tables(spark, docs):
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, table, "")
            assert out.columns == table.columns and out.count() >= 0
        assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() >= table.count()

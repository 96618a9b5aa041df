"""Prefix trees, hard negatives and quality scores against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from envseries.llm import cover_tree, factorisation, hard_negatives, prefix_tree, quality_score

TURNS = "conv_id long, turn int, role string, text string, parent string, n_bytes string"


def plain_tree(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends, children = (collections.defaultdict(list) for _ in range(3))
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, totals = [], {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), *totals[node],
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns() -> list[tuple]:
    """Invented chat turns: shared openings, copies, nested conversations, null roles, texts and turns, and one long conversation."""
    rng, rows = random.Random(3), []
    for conv in range(60):
        start = rng.choice(["hi", "hällo", None])
        rows += [(conv * 7 - 30, k if k or conv % 3 else None, rng.choice(["user", None]) if k > 3 else "user", start if k < 2 else f"t{rng.randrange(3)}") for k in range(rng.randrange(1, 12))]
    rows += [(1_000 + c, k, "user", f"again {k}") for c in range(40) for k in range(3)]
    return rows + [(5_000, k, "user", f"long {k % 7}") for k in range(700)] + [(5_001, k, "user", f"long {k % 7}") for k in range(650)]


@pytest.mark.parametrize("parts", [1, 8])
def test_prefix_tree(spark, parts):
    rows = made_up_turns()
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([(*r, "clash", None) for r in [*rows, (None, 0, "user", "no conversation")]], TURNS).repartition(parts)
    alone = spark.createDataFrame([(7_777,), (None,), (5_000,)], "conv_id long")
    conversations = {7_777: []}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    found = prefix_tree.prefix_tree(prefix_tree.turn_keys(turns), alone)
    assert sorted(map(tuple, found.collect()), key=str) == plain_tree(conversations)


def test_turns_of_one_conversation_in_many_tasks(spark):
    """Position and running hash don't depend on where the sorted rows are cut."""
    turns = prefix_tree.turn_keys(spark.createDataFrame([(1, k, "user", f"made up {k}", "", "") for k in range(5_000)], TURNS))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    found = []
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        rows = prefix_tree.running(turns).collect()
        found.append(sorted((r.position, r.a, r.b, r.up_a, r.up_b) for r in rows))
    spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len({r.part for r in rows}) > 1 and found[0] == found[1]
    assert [r[0] for r in found[0]] == list(range(1, 5_001)) and all(a[1:3] == b[3:] for a, b in zip(found[0], found[0][1:]))


def test_prefix_tree_without_rows(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_tree.prefix_tree(prefix_tree.turn_keys(empty)).collect() == []


def plain_negatives(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    usable = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    out = []
    for anchor, label, v in usable:
        if anchor in anchors:
            scored = sorted(((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in usable if i != anchor and len(w) == len(v)))
            for s, positive, _ in [x for x in scored if x[2] == label][:5]:
                near = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
                out += [(anchor, positive, k + 1, x[1], -s, -x[0]) for k, x in enumerate(near)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    """Copies, ties, zero and unusable vectors, two lengths, and several trees and blocks."""
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    rows = [(i, str(rng.integers(4)), (centres[rng.integers(12)] + 0.3 * rng.normal(size=6)).tolist()) for i in range(600)]
    rows += [(600 + i, str(i % 4), [0.5, 0.25, 0.0, 0.0, 1.0, 0.0]) for i in range(60)]
    rows += [(700 + i, str(i % 2), [1.0, float(i % 5)]) for i in range(20)]
    rows += [(800, "0", [0.0] * 6), (801, None, [1.0] * 6), (802, "0", None), (803, "0", [1.0, None, 0.0, 0.0, 0.0, 0.0]), (804, "1", [float("nan")] * 6), (805, "1", [float("inf")] * 6), (806, "2", [])]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label string, embedding array<double>, vector string").repartition(4)
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, set(range(0, 1_000, 10)))
    assert hard_negatives.hard_negatives(table.limit(0), table).collect() == []


def test_cover_tree_opens_few_nodes_of_clustered_vectors():
    rng = np.random.default_rng(4)
    x = np.floor(np.repeat(1_000 * rng.normal(size=(50, 3)), 100, 0) + 5 * rng.normal(size=(5_000, 3))).astype(np.int64)
    tree, verified = cover_tree.build(x), []
    original = cover_tree.products
    cover_tree.products = lambda a, b: verified.append(len(b)) or original(a, b)
    try:
        one = np.zeros(1, np.int64)
        asked = cover_tree.Asked(one, np.array([-np.inf]), np.array([np.inf]), one)
        _, scores, _ = cover_tree.search(tree, x, np.arange(5_000), np.zeros(5_000, np.int64), x[:1], np.array([0]), asked, True, 5)
    finally:
        cover_tree.products = original
    assert scores.tolist() == sorted((x[1:] @ x[0]).tolist(), reverse=True)[:5]
    assert sum(verified) < 2_500


def test_machine_equals_all_pairs():
    rng = np.random.default_rng(5)
    machine = factorisation.Machine(0.3, rng.normal(size=(20, 1 + factorisation.RANK)))
    rows = [np.sort(rng.choice(20, n, replace=False)) for n in (0, 1, 5, 12, 0)]
    values = [rng.normal(size=len(r)) for r in rows]
    got = factorisation.probability(machine, factorisation.Rows(np.concatenate(rows).astype(int), np.concatenate(values), np.cumsum([0, *map(len, rows)])))
    for p, row, x in zip(got, rows, values):
        total = 0.3 + machine.weight[row, 0] @ x + sum(x[i] * x[j] * (machine.weight[row[i], 1:] @ machine.weight[row[j], 1:]) for i in range(len(row)) for j in range(i))
        assert p == pytest.approx(1 / (1 + np.exp(-total)))


def test_quality_score_on_held_out_documents(spark):
    """Made-up texts of which the bad ones are shouted; odd rows are scored too."""
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(rng.randint(5, 200))) for _ in range(400)]
    rows = [(i, t.upper() + "!!" if i % 4 == 0 else t, len(t), "x") for i, t in enumerate(texts)]
    odd = [(1_000, None, None, "x"), (1_001, "", 0, "x"), (1_002, " \n", -3, "x"), (1_003, "a " * 200_000, 5, "x"), (None, "no id", 5, "x"), (7, texts[7], 0, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, n_chars int, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1), (5, None), (6, 3)], "doc_id long, quality int")
    machine = quality_score.fit_scorer(docs, labels.where(~quality_score.held_out()))
    found = quality_score.score(docs, machine).collect()
    assert len(found) == len(rows + odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(unseen) > 100 and np.mean([r.predicted == (r.doc_id % 4 > 0) for r in unseen]) > 0.95
    assert quality_score.score(docs.drop("n_chars").limit(0), machine).collect() == []
    nothing = quality_score.fit_scorer(docs, labels.where(F.lit(False)))
    assert {r.predicted for r in quality_score.score(docs, nothing).collect()} == {1}


def test_near_vectors_over_several_graphs(spark, monkeypatch):
    """Links and components of made-up clusters equal a full comparison, also between graphs and where no vector has a partner."""
    from envseries.llm import near_vectors

    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 150)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 16))
    rows = [(i, i % 2, (centres[rng.integers(60)] + 0.22 * rng.normal(size=16)).tolist()) for i in range(900)] + [(1_000 + i, 5, rng.normal(size=16).tolist()) for i in range(400)]
    unit = {i: (label, np.array(v) / np.linalg.norm(v)) for i, label, v in rows}
    linked = {i: [j for j, (other, w) in unit.items() if j != i and other == label and w @ v >= 0.93] for i, (label, v) in unit.items()}
    component = {}
    for i in sorted(unit):
        todo = [] if i in component else [i]
        while todo:
            j = todo.pop()
            if j not in component:
                component[j] = i
                todo += linked[j]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (len(linked[i]), component[i], component[i] == i) for i in unit}
    assert 0 < sum(map(len, linked.values())) and len(set(component.values())) < 1_200

"""Spelling variants, conversation trees and text likelihood against brute-force versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskframe.llm import language_model, prefix_tree, spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-z\u00c0-\u00ff]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("busy", [2, 100])
def test_spelling_variants(spark, busy):
    rng = random.Random(4)
    words = ["".join(rng.choices("ab\u00e9", k=rng.randint(4, 9))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(150)], k=400)) for _ in range(9)]
    texts += [None, "", "ABABAB, ababab! Ababab", texts[0], "x" * 50_000, "\u4e2d\u6587 12"]
    table = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = [tuple(r) for r in spelling.spelling_variants(table, busy=busy).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants(texts)
    assert spelling.spelling_variants(table.limit(0)).isEmpty()


def plain_tree(turns: list[tuple], ids: list[int]) -> set[tuple]:
    conversations = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        conversations[conv].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in sorted(conversations.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
        ends[tuple(path)].append(str(conv))
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return {
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], sha256(",".join(ends[p]).encode()).hexdigest())
        for p, m in members.items()
    }


@pytest.mark.parametrize("limits", [(1, 2), (16, 3), (1 << 14, 1000)])
def test_prefix_tree(spark, limits):
    # Invented chats: many begin alike, two hundred are the same, and one has 300 turns.
    rng = random.Random(6)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["Hi", "\u00e9", None])) for c in range(60) for t in range(rng.randint(1, 6))]
    turns += [(c, t, "user", "Same") for c in range(100, 300) for t in range(3)]
    turns += [(400, t, "user", "On") for t in range(300)] + [(401, None, "user", "Same"), (401, 0, "user", "Same"), (None, 0, "user", "Lost")]
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn long, role string, text string, key string, depth int")
    ids = spark.createDataFrame([(i,) for i in (5, 500, 501)], "conv_id long")
    got = [tuple(r) for r in prefix_tree.prefix_tree(table.repartition(4), ids, *limits).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(turns, [500, 501])
    assert prefix_tree.prefix_tree(table.limit(0)).isEmpty()


def test_queue_hands_out_what_it_spilled():
    rng, queue = random.Random(2), prefix_tree.MessageQueue(held=10)
    sent = [((rng.randrange(40),), i) for i in range(500)]
    for key, message in sent:
        queue.push(key, message)
    for key in sorted({key for key, _ in sent}):
        assert sorted(queue.pop_all(key)) == [m for k, m in sent if k == key]


def test_text_likelihood(spark):
    rng = random.Random(9)
    tongues = [["".join(rng.choices(letters, k=4)) for _ in range(60)] for letters in ("abcde", "vwxyz")]
    texts = [" ".join(rng.choices(rng.choice(tongues), k=rng.randint(1, 80))) for _ in range(600)]
    texts += [None, "", " \n", "Never Seen " * 3, " ".join(rng.choices(tongues[0], k=30_000)), texts[0]]
    rows = [(i, t, i % 10 == 0 if i < 600 else None if i == 603 else i % 2 == 0, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, word string")
    split = [(i, held is None or held, (t or "").lower().split() + [""]) for i, t, held, _ in rows]
    counts = Counter(w for _, held, words in split if not held for w in words)
    n, least = counts.total(), counts.total() + 0.1 * (len(counts) + 1)
    got = {r.doc_id: r for r in language_model.score_texts(table).collect()}
    assert len(got) == len(rows)
    for i, held, words in split:
        base = sum(math.log10((counts[w] + 0.1) / least) for w in words)
        assert tuple(got[i])[1:5] == (held, len(words), sum(w in counts for w in words), n)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    held = [got[i] for i, held, _ in split if held]
    # Words follow others of their language, which single counts don't know. Knowing it for sure would gain log10(2) = 0.3.
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.1
    assert language_model.score_texts(table.limit(0)).isEmpty()
    untrained = language_model.score_texts(table.withColumn("held_out", F.lit(True))).collect()
    assert all(math.isfinite(r.score) and r.train_tokens == 0 for r in untrained)

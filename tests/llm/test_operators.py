"""Operators on training text against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm import (
    decontamination, exact_dedup, licenses, mixing, quality, quotes, repeated_spans, simhash, token_rollups, url_rules,
)
from riskframe.llm.license_notices import NOTICES
from riskframe.llm.queries import exact_copies, page_verdicts, source_mix

SCHEMA = "doc_id long, text string, source string, id string, size string, slot string, content string, item string"
WORDS = "the quick brown fox jumps over lazy dogs while Éva señor reads old books near a quiet river bank today".split()


def make_texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages, nothing at all and one long text."""
    rng = random.Random(3)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(40)]
    passage = " ".join(rng.choices(WORDS, k=30))
    return [
        *prose,
        prose[0], prose[0].upper(), prose[1] + " end", passage, prose[2] + "\n" + passage, passage + " " + prose[3],
        None, "", " \n ", "É", "é", "word", " ".join(rng.choices(WORDS, k=5000)), passage[3:70],
    ]


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts under other columns' names too, which operators must not trip over."""
    sources = ["b", None, "a", "ä", ""]
    rows = [(i, t, sources[i % 5], "x", "x", "x", "x", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, no_docs):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(lower(text), []).append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def plain_simhash(text: str | None) -> int:
    words = [w for w in re.split("[\x20\x09-\x0d]+", lower(text)) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, no_docs):
    prints = [plain_simhash(t) for t in TEXTS]
    least = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            least[i] = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    want = {(i, f"{p:016x}", least[i]) for i, p in enumerate(prints)}
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == want
    assert simhash.near_duplicates(no_docs).count() == 0


def test_rows_without_an_id_are_grouped_and_returned(spark, scratch):
    copied, own = " ".join(WORDS), " ".join(reversed(WORDS))
    rows = [(1, copied), (None, copied), (None, own), (None, None), (2, "word"), (2, "another")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    table = spark.read.parquet(f"{scratch}/documents.parquet")
    near = simhash.near_duplicates(table).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near) == [(0, 0), (0, 0), (0, 1), (1, 1), (2, 2), (2, 2)]
    exact = exact_copies(spark, scratch).collect()
    digest = lambda text: sha256(lower(text).encode()).hexdigest()
    assert {tuple(r) for r in exact} == {
        (1, 1, 2, True, digest(copied)), (None, 1, 2, False, digest(copied)), (None, None, 1, True, digest(own)),
        (None, None, 1, True, digest(None)), (2, 2, 1, True, digest("word")), (2, 2, 1, True, digest("another")),
    }
    assert len(exact) == len(rows)
    plain = exact_dedup.exact_duplicates(table).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in plain) == [
        (0, 0, True), (0, 0, True), (0, 1, False), (1, 1, True), (2, 2, True), (2, 2, True),
    ]
    left = repeated_spans.remove_repeats(table).collect()
    assert sorted(bytes(r.kept).decode() for r in left) == sorted(text or "" for _, text in rows)


def test_stages_keep_one_row_of_each_text(spark, scratch):
    a, b, c, d = (" ".join(random.Random(i).choices(WORDS, k=60)) for i in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (1, b, "x"), (2, a, "x"), (2, c, "x"), (None, d, "x"), (None, d, "x"), (None, b, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, c)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = corpus_pipeline.drop_exact_copies(spark, docs, scratch)
    assert sorted(r.text for r in docs.collect()) == sorted([a, b, c, d])
    docs = corpus_pipeline.drop_near_copies(spark, docs, scratch)
    assert sorted(r.text for r in docs.collect()) == sorted([a, b, c, d])
    docs = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert sorted(r.text for r in docs.collect()) == sorted([a, b, d])
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch).collect()
    assert len({(r.shard, r.place, r.in_block) for r in mixed}) == len(mixed)
    assert sorted((r.doc_id or 0, r.text) for r in mixed) == sorted([(2, a), (1, b), (0, d)])
    assert source_mix(spark, scratch).count() == len(rows)
    kept = [tuple(r) for r in exact_copies(spark, scratch).where("kept").select("doc_id", "group_size").collect()]
    assert sorted(kept, key=str) == sorted([(2, 3), (1, 2), (2, 1), (None, 2)], key=str)


@pytest.mark.parametrize("held", [100, 10**6, 10**10])
def test_every_close_pair_of_fingerprints_shares_a_probe(held):
    rng = np.random.default_rng(held)
    groups = simhash.group_bits(rng.random((64, 64)), simhash.part_count(held, 3))
    assert sorted(sum(groups, [])) == list(range(64))
    costs = rng.random((50, len(groups), simhash.MOST_UNITS + 1))
    costs[:, :, 0] = 0
    units = simhash.choose_units(costs, 4)
    assert (units.sum(axis=1) == 4).all()
    for row in units:
        for _ in range(20):
            flips = set(rng.choice(64, 3, replace=False).tolist())
            assert any(len(flips & set(g)) < u for g, u in zip(groups, row))


def test_contained_items(spark, docs, no_docs):
    items = [(0, TEXTS[43]), (1, TEXTS[43] + " and some more words here"), (2, "Word!"), (3, None), (4, "not in any text of these")]
    table = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t, n: {tuple(w[i : i + n]) for w in [re.findall(r"\w+", (t or "").lower())] for i in range(len(w) - n + 1)}
    want = set()
    for item, text in items:
        own = cut(text, min(5, len(re.findall(r"\w+", text or "")) or 5))
        n = len(next(iter(own), ()))
        want |= {(i, item) for i, t in enumerate(TEXTS) if own and len(own & cut(t, n)) >= 0.8 * len(own)}
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()} == want
    assert decontamination.contained_items(no_docs, table).count() == 0


def test_remove_repeats(docs, no_docs):
    seen, want = set(), set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        want.add((i, len(data), len(gone), sum(k - 1 not in gone for k in gone), sha256(kept).hexdigest(), kept))
    got = repeated_spans.remove_repeats(docs).collect()
    assert {(*r[:5], bytes(r.kept)) for r in got} == want
    assert repeated_spans.remove_repeats(no_docs).count() == 0


def test_copied_text_costs_its_namesake_nothing(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(rng.choices(WORDS, k=30)) + str(i) for i in range(3))
    rows = [(0, a), (1, a + b), (1, c), (1, a + b), (2, c + a), (2, a)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = repeated_spans.remove_repeats(table)
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in left.collect()) == sorted([(0, a), (1, b), (1, b), (1, c), (2, ""), (2, "")])


def test_repeats_shuffle_texts_once(spark, docs):
    result = repeated_spans.remove_repeats(docs)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") >= 2


def test_merge_runs_sorts_and_knows_common_prefixes():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(n)) for n in (0, 1, 7, 30, 30)]
    coded = []
    for run in runs:
        rows = np.frombuffer(b"".join(x.ljust(16, b"\0") for x in run), np.uint8).reshape(-1, 16)
        shared, rest = repeated_spans.front_code(rows, np.array([len(x) for x in run], int))
        assert rest == b"".join(x[n:] for x, n in zip(run, shared))
        coded.append(iter([(n, x, ()) for n, x in zip(shared.tolist(), run)]))
    merged = list(repeated_spans.merge_runs(coded))
    assert [x for _, x, _ in merged] == sorted(sum(runs, []))
    assert all(s == repeated_spans.common_prefix(a[1], b, 0) for a, (s, b, _) in zip(merged, merged[1:]))


def test_mix_gives_every_source_its_target(docs, no_docs):
    sized = mixing.measured(docs).cache()
    targets = mixing.source_targets(sized, (5.0, 2.0, 1.0), 3).cache()
    assert [r.source for r in targets.orderBy("source_no").collect()] == ["", "a", "b", "ä", None]
    mixed = mixing.mix(sized, targets, block_words=16, shard_blocks=8).cache()
    taken = mixed.join(sized, "id").groupBy("source").agg(F.sum("words").alias("taken")).collect()
    target = {r.source: r.target for r in targets.collect()}
    assert all(abs(r.taken - target[r.source]) <= 1 for r in taken)
    over = mixed.groupBy("id").agg(F.sum("words").alias("taken")).join(sized, "id").where("taken > 3 * size")
    assert over.isEmpty()
    words = F.size(F.split("text", " "))
    assert mixing.mixed_text(docs, mixed).agg(F.sum(words)).first()[0] == mixed.agg(F.sum("words")).first()[0]
    none = mixing.measured(no_docs)
    assert mixing.mix(none, mixing.source_targets(none, (1.0,), 3)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation(size):
    index, sizes, key = np.arange(size), np.full(size, size), np.full(size, -7)
    there = mixing.permute(index, sizes, key)
    assert sorted(there) == list(range(size))
    assert (mixing.permute(there, sizes, key, inverse=True) == index).all()


def test_quality_on_held_out_texts(spark, no_docs):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(WORDS, k=80)) for _ in range(300)]
    rows = [(i, t if i % 3 else t.replace(" ", "$$ ## "), int(i % 3 > 0)) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, (300, None, None), (301, "", None)], "doc_id long, text string, quality int")
    model = quality.train(table, table.where("doc_id < 200"))
    scores = table.select("doc_id", "quality", quality.quality_score(model, "text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    assert np.mean([(r.score >= 0.5) == r.quality for r in scores if 200 <= r.doc_id < 300]) > 0.95
    untrained = quality.train(no_docs, table.where("false"))
    assert table.select(quality.quality_score(untrained, "text")).first()[0] == 0.5


def test_urls(spark):
    urls = {
        "http://A.Example.org/es/1?x": "block", "https://example.org/en/12": "block", "https://example.org/en/2": "allow",
        "http://notexample.org/es/": "allow", "http://x.com/de/": "block", "http://x.com#/de/": "allow", "x.com/de/": "allow",
        None: "allow", "": "allow", "http://cheap-pills.net/": "block",
        "http://www.buy-pills.com": "block", "http://pills.net/": "allow", "http://x.net/cheap-pills": "allow",
    }
    rules = url_rules.prefix_rules(spark, [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")])
    rules = rules.union(url_rules.host_pattern_rules(spark, [("block", "pills", "(buy|cheap)-pills")]))
    pages = spark.createDataFrame([(u, "mine") for u in [*urls, *urls]], "url string, rule string")
    judged = url_rules.judge_urls(pages, rules).collect()
    assert len(judged) == 2 * len(urls)
    assert {r.url: r.verdict for r in judged} == urls


def test_only_junk_sites_are_blocked_by_name(spark, scratch):
    # Site names made up for the test.
    hosts = {
        "m.adult-x.net": "block", "ads.x.net": "block", "free-bets.com": "block", "my-link-farm.net": "block", "casino.x.net": "block",
        "adult-education.net": "allow", "hill-farm.net": "allow", "alphabets.com": "allow", "student-loans.net": "allow", "x.net/ads": "allow",
    }
    pages = spark.createDataFrame([(i, f"http://{host}/") for i, host in enumerate(hosts)], "page_id long, url string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r.verdict for r in page_verdicts(spark, scratch).collect()}
    assert [got[i] for i in range(len(hosts))] == list(hosts.values())


def test_reply_threads(spark):
    # Invented messages.
    rows = [
        ("a", 1, 1, "Shall we meet?\n\nI can bring tea."), ("b", 1, 2, "> Shall we meet?\n\nYes, on Monday."),
        ("c", 1, 3, ">> Shall we meet?\n> Yes, on Monday.\n\nFine."), ("d", 2, 4, "> Shall we meet?\nWho wrote this?"),
        ("e", 1, 5, None), ("e", 1, 5, None), (None, 1, 6, "lost"),
    ]
    table = spark.createDataFrame(rows, "message string, list long, sent long, text string")
    got = {r.id: (r.parent, r.root, r.depth, r.text) for r in quotes.reply_threads(table, "message", "list", "sent").collect()}
    assert got == {
        "a": (None, "a", 0, "Shall we meet?\n\nI can bring tea."), "b": ("a", "a", 1, "Yes, on Monday."),
        "c": ("b", "a", 2, "Fine."), "d": (None, "d", 0, "Who wrote this?"), "e": (None, "e", 0, ""),
        None: (None, None, 0, "lost"),
    }
    assert quotes.reply_threads(table.limit(0), "message", "list", "sent").isEmpty()


def test_quote_belongs_to_its_latest_author(spark):
    # Invented messages. The last has 20,000 quoted lines.
    long = "\n".join(f"line {i}" for i in range(20_000))
    rows = [
        (1, 1, 1, "Thanks."), (2, 1, 2, "Thanks."), (3, 1, 3, "> thanks. \n\nWelcome."), (4, 1, 4, "Thanks."),
        (5, None, 5, "> Thanks.\n\nAlone."), (6, 2, 1, long), (7, 2, 2, "> " + long.replace("\n", "\n> ") + "\nRead."),
    ]
    table = spark.createDataFrame([(*r, "x", "x") for r in rows], "id long, scope long, sent long, text string, parent string, digest string")
    got = {r.id: (r.parent, r.text) for r in quotes.reply_threads(table, "id", "scope", "sent").collect()}
    assert got == {
        1: (None, "Thanks."), 2: (None, "Thanks."), 3: (2, "Welcome."), 4: (None, "Thanks."), 5: (None, "Alone."), 6: (None, long), 7: (6, "Read."),
    }


def test_license_notices(spark, no_docs):
    notice = "Permission to use and copy this invented work is given to all who ask"
    texts = ["before. " + notice + " after", notice.replace("invented", "made up"), notice[:30], None, "", notice + ". " + notice]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_notices(table, {"invented": notice}).collect()
    assert sorted((r.doc_id, r.start) for r in found) == [(0, 8), (1, 0), (5, 0), (5, len(notice) + 2)]
    assert next(r.end for r in found if r.doc_id == 0) == 8 + len(notice)
    assert licenses.license_notices(no_docs, {"invented": notice}).count() == 0


def test_license_notices_with_a_gap_or_an_insertion(spark):
    notice = NOTICES["MIT permission"]
    clause = "and to permit persons to whom the Software is furnished to do so, "
    assert clause in notice
    added = " ".join(f"word{i}" for i in range(30))
    texts = [notice.replace(clause, ""), notice.replace(clause, f"{clause}{added} "), notice[: len(notice) // 2]]
    table = spark.createDataFrame([(i, f"Before. {t} After.") for i, t in enumerate(texts)], "doc_id long, text string")
    found = licenses.license_notices(table, {"MIT": notice}).collect()
    size = len(re.findall(r"\w+", notice))
    assert sorted((r.doc_id, round(r.coverage * size), r.start, r.end) for r in found) == [
        (0, size - 13, 8, 8 + len(texts[0]) - 1), (1, size, 8, 8 + len(texts[1]) - 1),
    ]


def test_short_license_notices_with_changed_words(spark):
    rng = random.Random(4)
    rows, want = [("Released under an MIT License.",)], {("MIT", 0.8, "Released under an MIT License.")}
    for name, notice in NOTICES.items():
        words = re.findall(r"\w+", notice)
        for _ in range(20):
            changed = set(rng.sample(range(1, len(words) - 1), len(words) // 5))
            text = " ".join("other" if i in changed else w for i, w in enumerate(words))
            rows.append((text,))
            want.add((name, 1 - len(changed) / len(words), text))
    found = licenses.license_notices(spark.createDataFrame(rows, "text string"), NOTICES, id_col="text").collect()
    assert {(n, round(c, 9), t) for n, c, t in want} <= {(r.license, round(r.coverage, 9), r.text) for r in found}


def test_token_totals_ignore_repeated_commits(spark, scratch):
    schema = "source string, lang string, tokenizer string, tokens long, sign int"
    first = spark.createDataFrame([("a", "en", "t", 5, 1), ("a", "en", "t", 7, 1), (None, "en", "t", 2, 1)], schema)
    revised = spark.createDataFrame([("a", "en", "t", 5, -1), ("a", "en", "t", 6, 1), (None, "en", "t", 2, -1)], schema)
    for name, batch in (("1", first), ("2", revised), ("2", revised), ("1", first)):
        token_rollups.commit_batch(token_rollups.signed_totals(batch), f"{scratch}/totals", name)
    assert [tuple(r) for r in token_rollups.token_totals(spark, f"{scratch}/totals").collect()] == [("a", "en", "t", 2, 13)]

"""Operators on training text against slow, plain versions of them. All rows are made up for these tests."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

from riskframe.llm import decontamination, licenses, mixing, url_rules
from riskframe.llm.queries import corpus_tokens


def test_license_index_finds_what_aligning_everything_finds(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(12)]  # few, so that notices repeat their own words
    notices = {f"n{size}": " ".join(rng.choices(words, k=size)) for size in (1, 2, 4, 5, 7, 11, 30, 60)}
    texts = [None, "", " ".join(rng.choices([f"x{i}" for i in range(50)], k=20_000)) + " " + notices["n60"]]
    for notice in notices.values():
        for _ in range(8):
            near = notice.split()
            for _ in range(len(near) // 6):
                at = rng.randrange(len(near))
                near[at : at + rng.choice((0, 1))] = rng.choice(([], ["new"], ["new", "newer"]))
            texts.append(" ".join([*rng.choices(["and", "or"], k=9), *near, *rng.choices(["and", "or"], k=9), *near]))
    hasher, want = decontamination.ShingleHasher(), set()
    for doc_id, text in enumerate(texts):
        spans = [m.span() for m in re.finditer(r"\w+", text or "")]
        for name, notice in notices.items():
            own, size = notice.split(), len(notice.split())
            least = size - decontamination.missable(size, 0.8)
            row = licenses.unbroken(size, least)
            runs = {tuple(own[i : i + row]) for i in range(size - row + 1)}
            found = licenses.align(hasher.words(notice)[1], hasher.words(text)[1], least) if text else []
            for _, first, last in found:
                here = text.split()[first : last + 1]
                if any(tuple(here[i : i + row]) in runs for i in range(len(here) - row + 1)):
                    want.add((doc_id, name, spans[first][0], spans[last][1]))
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, license string, start int")
    got = {(r.doc_id, r.license, r.start, r.end) for r in licenses.license_notices(table, notices).collect()}
    assert want <= got and {name for _, name, *_ in want} == set(notices)


def test_url_verdicts_match_trying_every_rule(spark):
    rng = random.Random(5)
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/"), ("allow", "a.com/de/x")]
    hosts = ["example.org", "www.Example.org", "notexample.org", "a.com", "b.a.com", "com", "org", "x.net", ""]
    paths = ["", "/", "/es", "/es/", "/en/1", "/en/12/a", "/en/2", "/de/", "/de/x", "/de/xy", "/DE/"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{host}{path}{rng.choice(['', '?q=/de/', '#/es/'])}" for host in hosts for path in paths]
    urls += [None, "", "a.com/de/", "http://a.com/de/" + "long" * 50_000]

    def plain(url):
        if url is None or "://" not in url:
            return None, "allow"
        host, path = re.match("([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        fits = []
        for verdict, rule in rules:
            site, start = rule.split("/", 1)
            if ("." + host.lower()).endswith("." + site) and path.startswith("/" + start):
                fits.append((len(rule), rule, verdict))
        return max(fits)[1:] if fits else (None, "allow")

    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    judged = url_rules.judge_urls(pages, url_rules.prefix_rules(spark, rules))
    assert {r.url: (r.rule, r.verdict) for r in judged.collect()} == {u: plain(u) for u in urls}
    assert url_rules.judge_urls(pages.limit(0), url_rules.prefix_rules(spark, rules)).isEmpty()


def test_source_targets_match_sharing_step_by_step(spark):
    sizes, weights = {"a": 1000, "b": 10, "c": 400, "d": 3, "é": 0, None: 90}, (5.0, 2.0, 1.0)
    weight = {source: weights[i % 3] for i, source in enumerate(sizes)}
    want, open_ = {}, set(sizes)
    while True:
        left = sum(sizes.values()) - sum(want.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            break
        want |= {s: 3.0 * sizes[s] for s in full}
        open_ -= full
    want |= share
    sized = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "id long, source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sized, weights, 3).collect()}
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_corpus_tokens_match_counting_what_is_left(spark, scratch, monkeypatch):
    # A vocabulary of single bytes has a token for each byte of a text.
    names = ("byte_bpe_50k", "byte_bpe_multi_50k")
    for name in names:
        with open(f"{scratch}/{name}.tiktoken", "wb") as ranks:
            ranks.writelines(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    monkeypatch.setenv("TOKENIZER_DIR", scratch)
    texts = ["two words", "", None, "é ü", "gone", "long " * 30_000, "two words", "toxic as well"]
    docs = [(i, t, ["a", None][i % 2], ["en", "de", None][i % 3], -1) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, tokens long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i in (4, 7))) for i in range(len(texts))], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    documents, tokens = Counter(), Counter()
    for doc_id, text, source, lang, _ in docs:
        if doc_id not in (4, 7):
            documents[source, lang] += 1
            tokens[source, lang] += len((text or "").encode())
    got = {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in corpus_tokens(spark, scratch).collect()}
    assert got == {(*key, name): (documents[key], tokens[key]) for key in documents for name in names}

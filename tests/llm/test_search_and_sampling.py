"""Address rules, ranked search and resampling against plain Python on rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from whorl.llm import ranked_search
from whorl.llm.importance_sampling import resample
from whorl.llm.ranked_search import rank_documents
from whorl.llm.url_rules import crawl_scope, filter_cascade, judge_urls, listed_in

DOCS = "doc_id long, text string, extra string, score long"


def _texts(n: int, seed: int = 5) -> list:
    """Made-up texts over few words: ties, copies, odd separators, capitals and other scripts."""
    rng = random.Random(seed)
    words = ["a", "The", "the", "cat", "ÉCOLE", "école", "x1", "straße", "世界", "dog", "runs", "İ", "far"]
    texts = [rng.choice([" ", "\n", "--", ", ", "\u00a0 "]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    return texts + texts[:n // 4] + [None, "", " .,! ", "word" * 500, "cat " * 5000]


def _split(text, pattern="[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(pattern, lowered)


def _ranking(docs, items, top):
    bags = {i: Counter(_split(t)) for i, t in docs}
    n_docs, n_words = sum(1 for b in bags.values() if b), sum(sum(b.values()) for b in bags.values())
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags.items():
            m = 50 + 50 * sum(bag.values()) * n_docs // n_words
            score = 0
            for term in set(_split(text)):
                df = sum(1 for b in bags.values() if term in b)
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += w * (1_000_000_000 * bag[term] // (1000 * bag[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("round_items", [2_000, 3])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, round_items):
    monkeypatch.setattr(ranked_search, "ROUND_ITEMS", round_items)
    docs = list(enumerate(_texts(80)))
    items = [(1, "The cat runs"), (2, "école, far away"), (3, "unknown"), (4, None), (5, "cat cat 世界"), (6, "")]
    found = rank_documents(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS).repartition(5),
                           spark.createDataFrame(items, "item_id long, text string"), top=7)
    assert sorted(map(tuple, found.collect())) == _ranking(docs, items, 7)


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a", "", 1)], []), ([(None, "a", "", 1)], [(1, "a"), (None, "a")])])
def test_ranked_search_without_rows(spark, docs, items):
    found = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0


def test_repeated_documents_and_items_in_a_ranking(spark):
    docs = [(7, "cat dog", "", 1), (7, "cat dog", "", 1), (7, "cat", "", 1), (8, "far", "", 1), (9, "far", "", 1), (10, "a", "", 1)]
    found = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, "cat"), (1, "dog")], "item_id long, text string"))
    rows = sorted(found.collect())
    assert [(r.item_id, r["rank"], r.doc_id) for r in rows] == [(1, 1, 7), (1, 2, 7), (1, 3, 7)]


def _features(text):
    words = _split(text)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _resampled(docs, target, percent, min_words, buckets):
    place = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(place(f) for text in texts for f in _features(text)) for texts in ([d[1] for d in docs], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + buckets) / ((s[b] + 1) * (sum(t.values()) + buckets))))
            for b in range(buckets)}
    rows = []
    for doc, text in docs:
        features = _features(text)
        weight = sum(gain[place(f)] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= 2 * min_words - 1), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_resampling_equals_hashing_every_feature(spark):
    docs = list(enumerate(_texts(150)))
    target = ["the cat runs far", None, "École école"]
    found = resample(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS).repartition(3),
                     spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=10, buckets=500)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == _resampled(docs, target, 30, 10, 500)


def test_resampling_odd_tables(spark):
    target = spark.createDataFrame([], "text string")
    assert resample(spark.createDataFrame([], DOCS), target).count() == 0
    long_text = "cat " * 30
    rows = resample(spark.createDataFrame([(None, long_text, "", 1), (3, long_text, "", 1), (3, long_text, "", 1)], DOCS), target, percent=100).collect()
    assert sorted(r["rank"] for r in rows if r.doc_id == 3) == [1, 2]
    assert [(r.score, r["rank"]) for r in rows if r.doc_id is None] == [(None, None)]


def _judged(url, rules):
    url = url or ""
    rest = url.split("://", 1)[1] if "://" in url else ""
    host = re.sub("[A-Z]", lambda c: c[0].lower(), re.match("[^/?#]*", rest)[0])
    path = re.match("[^?#]*", rest[len(host):])[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


ODD_URLS = [None, "", "example.com/en/", "http://", "http://com", "http://COM/", "http://a.b.Example.com/en/x?u=://net/es/", "http://example.com/en",
            "http://example.com?/en/", "https://www.example.com/en/#://", "x://y://z.com/", "http://notexample.com/en/", "http://.com/", "http://com./",
            "http://example.com:80/en/", "http://net/es/", "http://" + "a." * 3000 + "net/fr/" + "b" * 5000, "a\nb://m.net/es/\n?"]


def test_crawl_scope_on_odd_addresses(spark):
    rules = [tuple(r) for r in crawl_scope(spark).collect()]
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(ODD_URLS)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, crawl_scope(spark)).collect()}
    assert got == {k: _judged(u, rules) for k, u in enumerate(ODD_URLS)}
    assert judge_urls(pages.limit(0), crawl_scope(spark)).count() == 0
    assert {r.verdict for r in judge_urls(pages, crawl_scope(spark).limit(0)).collect()} == {"allow"}


def test_long_rule_lists_are_exact(spark):
    rng = random.Random(3)
    hosts = [".".join(rng.choices(["a", "b", "c", "d", "e"], k=rng.randint(1, 4))) for _ in range(1500)]
    rules = sorted({(h, rng.choice(["/", "/a", "/ab/", ""])): rng.choice(["allow", "block"]) for h in hosts[:500]}.items())
    rules = [(v, h, p) for (h, p), v in rules]
    urls = [f"http://{h}/{rng.choice(['', 'a', 'ab/c', 'b'])}" for h in hosts]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()}
    assert got == {k: _judged(u, rules) for k, u in enumerate(urls)}


def test_cascade_corrects_its_own_mistakes(spark):
    universe = spark.range(40_000).selectExpr("cast(id as string) as key")
    levels = filter_cascade(universe.where("key % 10 = 0"), universe)
    assert len(levels) > 3
    assert universe.where(listed_in(levels, universe["key"]) != (universe["key"] % 10 == 0)).count() == 0

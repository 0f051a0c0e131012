"""Corpus operators against brute-force versions, on small made-up rows with odd cases."""

import collections
import hashlib
import random
import re

import pytest

from whorl.llm import jaccard_join, jobs, repeated_text
from whorl.llm.decontamination import benchmark_windows, contamination, proximity_matches
from whorl.llm.licenses import find_licenses, known_licenses
from whorl.llm.mixing import mix_sources
from whorl.llm.pii import SpanModel, redact, span_report
from whorl.llm.boosted_trees import BoostedTrees
from whorl.llm.quality_rules import apply_quality_rules, fit_quality_rules
from whorl.llm.site_quality import classify_quality, fit_quality_model

SCHEMA = "doc_id long, text string, lang string, source string, n long, words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"word{k * 7919 % 1009}" for k in range(300))


def documents(spark, texts):
    """Rows with a null source and extra columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(k, t, "en", None if k % 5 == 4 else f"s{k % 3}", 1, "x") for k, t in enumerate(texts)], SCHEMA)


def edited(text, every, mark):
    """A near copy: each ``every``-th word is replaced."""
    return " ".join(f"{mark}{k}" if k % every == every - 1 else w for k, w in enumerate(text.split(" ")))


ODD = [None, "", "  \n\t", "one", "One", "é É", "a b c d", "A\tB  c\nd", "\U0001F600 " * 30, "x" * 5000]
TEXTS = ODD + [BASE, BASE, BASE.upper(), edited(BASE, 120, "p"), edited(BASE, 110, "q"), edited(BASE, 40, "r"), edited(BASE, 12, "s"),
               BASE[:700] + " other words follow here", "tail " + BASE[900:], "ab" * 600, "ab" * 300 + "c" + "ab" * 250]


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_shingle_join_equals_all_pairs(spark):
    texts = TEXTS + [edited(BASE, 60 + k, f"z{k}x") for k in range(12)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents(spark, texts)).collect()}
    assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("max_classes", [repeated_text.MAX_CLASSES, 2])
def test_repeat_removal_equals_counting_all_strings(spark, monkeypatch, max_classes):
    monkeypatch.setattr(repeated_text, "MAX_CLASSES", max_classes)
    data = [(t or "").encode() for t in TEXTS]
    n = repeated_text.LENGTH
    seen = collections.Counter(d[k:k + n] for d in data for k in range(len(d) - n + 1))
    expected = {}
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - n + 1):
            if seen[d[k:k + n]] > 1:
                gone[k:k + n] = [True] * n
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected[i] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    assert sum(v[1] for v in expected.values()) > 5000
    assert {r[0]: tuple(r)[1:] for r in repeated_text.remove_repeats(documents(spark, TEXTS)).collect()} == expected


def test_repeat_removal_gives_the_text_that_stays(spark, tmp_path):
    shared = BASE[:500]
    texts = [f"before {shared}é after", f"{shared}è", "nothing shared", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.text, r.n_removed) for r in jobs.repeat_removal(spark, str(tmp_path)).collect()}
    # Both accented letters begin with the same byte, which goes with the shared string.
    assert got == {0: ("before \ufffd after", 501), 1: ("\ufffd", 501), 2: ("nothing shared", 0), 3: ("", 0)}


def test_contamination_equals_phrase_search(spark):
    words = BASE.split(" ")
    items = [(1, " ".join(words[10:30])), (2, "Short item"), (3, ""), (None, "no id here"), (10, " ".join(words[10:20])), (4, None)]
    texts = TEXTS + ["a SHORT, item! and more", "short items", " ".join(words[5:25]) + " short item"]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    windows = collections.defaultdict(set)
    for i, t in items:
        w = find(t)
        for k in range(max(1, len(w) - 9)) if w and i is not None else []:
            windows[tuple(w[k:k + 10])].add(str(i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in contamination(documents(spark, texts), benchmark).collect()}
    for i, t in enumerate(texts):
        w, hit, ids = find(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    ids |= found
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert got[i] == (len(w), len(hit), len(ids), digest, bool(hit)), t
    empty = contamination(documents(spark, texts), benchmark.limit(0))
    assert empty.where("contaminated").isEmpty() and empty.count() == len(texts)


def test_proximity_finds_an_edited_passage(spark):
    words = BASE.split(" ")
    benchmark = spark.createDataFrame([(1, " ".join(words[10:20]))], "item_id long, text string")
    passage = words[10:20]
    texts = [" ".join([*passage[:5], "inserted", *passage[5:]]), " ".join(reversed(passage)), "nothing", None]
    found = proximity_matches(documents(spark, texts), benchmark_windows(benchmark), slop=1)
    assert [r.doc_id for r in found.collect()] == [0]


def test_personal_data_spans_and_redaction(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "a@b.c_d@e.f x@y.z.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4", "\U0001F600 é +49 30 1234567-- a@b.co",
             "4111 1111 1111 1111 and 4111 1111 1111 1112", "4" * 30000 + " " + "a" * 30000, "call +1 (729) 555-7725  "]
    model = SpanModel(BoostedTrees([]), float("inf"))
    got = [r.spans for r in span_report(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert got == ["", "", "email:0:5,email:5:11,email:12:17", "ip:0:7,ip:8:15,ip:26:36", "phone:4:18,email:21:27", "card:0:19", "",
                   "phone:5:22"]
    redacted = redact(documents(spark, texts), model).orderBy("doc_id")
    assert redacted.columns == documents(spark, texts).columns
    assert [r.text for r in redacted.collect()][:5] == [
        None, "", "[EMAIL][EMAIL] [EMAIL].", "[IP].[IP] 256.1.1.1 [IP]", "\U0001F600 é [PHONE]-- [EMAIL]"]


def test_mix_meets_targets_with_at_most_two_copies(spark):
    texts = [None, ""] + ["w " * (1 + k * 37 % 200) for k in range(300)]
    rows = mix_sources(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    by_source = collections.defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        s = by_source[r.source]
        s[0], s[1], s[2] = s[0] + r["size"], s[1] + r.taken, r.target
    total = sum(s[0] for s in by_source.values())
    assert sum(s[2] for s in by_source.values()) == pytest.approx(1.5 * total)
    for size, taken, target in by_source.values():
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= 0.01 * size
    assert mix_sources(documents(spark, [])).count() == 0


def test_licenses_match_whole_parts_only(spark):
    texts = ["licenced under the APACHE Licence; version 2.0!", "Text.\nReleased under the MIT License.\nMore", None, "",
             "We think that it was released under the MIT License last year.", "Copyright 2020 Someone\nMIT License"]
    got = [(r.licenses, r.whole) for r in find_licenses(documents(spark, texts), known_licenses(spark)).orderBy("doc_id").collect()]
    assert got == [(["Apache-2.0"], True), (["MIT"], False), ([], False), ([], False), ([], False), (["MIT"], True)]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose, of which some is junk and some holds an insult."""
    words = random.Random(7)
    prose = [" ".join("".join(words.choices("abcdefgh", k=3)) for _ in range(60)) for _ in range(400)]
    texts = [t.replace(" ", "$# ") if k % 10 == 0 else t.replace(" ", f" nastyword x{k} ", 9) if k % 10 == 1 else t for k, t in enumerate(prose)]
    labels = spark.createDataFrame([(k, int(k % 10 != 0), int(k % 10 == 1)) for k in range(0, len(texts))], "doc_id long, quality int, toxic int")
    return texts, labels


def test_learned_filters_judge_unlabelled_documents(spark, labelled):
    texts, labels = labelled
    docs = documents(spark, texts + [None, ""])
    train = labels.where("doc_id < 250")
    model, (rules, terms) = fit_quality_model(docs, train), fit_quality_rules(docs, train)
    assert "nastyword" in terms
    for judged in (classify_quality(docs, model), apply_quality_rules(docs, rules, terms)):
        kept = {r.doc_id: r.kept for r in judged.collect()}
        assert len(kept) == len(texts) + 2 and not kept[len(texts)] and not kept[len(texts) + 1]
        held_out = range(250, len(texts))
        assert sum(kept[k] == (k % 10 > 1) for k in held_out) >= 0.95 * len(held_out)


def test_filters_without_labels_or_documents(spark, labelled):
    labels = labelled[1].limit(0)
    docs = documents(spark, TEXTS)
    assert fit_quality_rules(docs, labels) == ([], [])
    assert classify_quality(docs.limit(0), fit_quality_model(docs, labels)).count() == 0


def test_statistics_equal_a_plain_count(spark):
    texts = TEXTS + ["a b c\na b c\n \n \nd", "# $ a|b <c>", "q w e r t y u i o " * 5]
    got = {r.doc_id: r for r in apply_quality_rules(documents(spark, texts), [], []).collect()}
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))

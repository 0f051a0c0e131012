"""Base spans against plain Python patterns on made-up texts, and on one very long text."""

import random
import re

from whorl.llm.boosted_trees import BoostedTrees
from whorl.llm.pii import SpanModel, span_report

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match.split("."))
            or kind == "phone" and 9 <= len(digits) <= 15 or kind == "card" and 12 <= len(digits) <= 19 and _luhn(digits))


def _spans(text):
    kinds = list(BASE)
    found = [(m.start(), kinds.index(k), m.end(), k) for k in kinds for m in re.finditer(BASE[k], text or "") if _valid(k, m[0])]
    return ",".join(f"{k}:{start}:{end}" for start, _, end, k in sorted(found))


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(11)
    pieces = ["a", "@", ".", "-", " ", "+", "1", "2", "25", "10.0.0.", "4111 1111 1111 1111", "b.c", "\U0001F600", "\n", "(", "+49 30 1234567", "x@y.de"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(600)] + [None, "", "x@y.de," * 2500]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(4)
    none = SpanModel(BoostedTrees([]), 0.0)
    assert {r.doc_id: r.spans for r in span_report(docs, none).collect()} == {k: _spans(t) for k, t in enumerate(texts)}


def test_a_million_numbers_in_one_text(spark):
    docs = spark.createDataFrame([(1, "12," * 1_000_000 + " x@y.de")], "doc_id long, text string")
    assert span_report(docs, SpanModel(BoostedTrees([]), 0.0)).first()["spans"] == "email:3000001:3000007"

"""Full licence texts and standard headers, alone and inside longer documents."""

import textwrap
from importlib.resources import files

from whorl.llm.licenses import find_licenses, known_licenses


def test_full_texts_and_headers(spark):
    text = lambda name: files("whorl.llm").joinpath(f"license_texts/{name}.txt").read_text(encoding="utf-8")
    mit, bsd2, bsd3 = text("MIT"), text("BSD-2-Clause"), text("BSD-3-Clause")
    wrapped = "\n\n".join(textwrap.fill(p, 50) for p in mit.split("\n\n"))
    header = text("Apache-2.0").split("[name of copyright owner]")[1]
    cases = [(f"MIT License\n\nCopyright (c) 2020 Someone\n\n{wrapped}", ["MIT"], True),
             (f"A library.\n\n{mit}\n\nThanks to all.", ["MIT"], False),
             (text("Apache-2.0"), ["Apache-2.0"], True), (text("GPL-3.0"), ["GPL-3.0"], True),
             (f"Notes\n\n{bsd2}\n\nEnd", ["BSD-2-Clause"], False), (f"Notes\n\n{bsd3}\n\nEnd", ["BSD-3-Clause"], False),
             (bsd3.replace("the copyright holder nor", "Some Company nor"), ["BSD-3-Clause"], True),
             ("/*\n" + textwrap.indent(header, " * ", lambda line: True) + "\n */\nclass A {}", ["Apache-2.0"], False),
             (mit.split("\n\n")[2], [], False), (bsd2.split("\n\n")[0], [], False)]
    docs = spark.createDataFrame([(k, t) for k, (t, *_) in enumerate(cases)], "doc_id long, text string")
    got = find_licenses(docs, known_licenses(spark)).orderBy("doc_id").collect()
    assert [(r.licenses, r.whole) for r in got] == [(ids, whole) for _, ids, whole in cases]

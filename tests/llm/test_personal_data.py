"""A fitted model finds personal data that no base pattern knows."""

from whorl.llm import pii
from whorl.llm.boosted_trees import BoostedTrees
from whorl.llm.pii import fit_span_model, redact


def test_fitted_model_adds_other_formats_and_leaves_other_numbers(spark):
    # Made-up addresses and numbers.
    private = ["(030) 1234567", "name@localhost", "(212) 555-0142", "212-555-0142", "030/1234567", "4111.1111.1111.1111"]
    others = ["2021-03-14", "14.03.2021", "1234567", "12 345 678", "3.14159265", "978-3-16-148410-0", "1914-1918", "HEAD@{1}", "key=a12345678b"]
    known = [f"Call +1 (212) 555-{k:04d} or write to name{k}@mail.example.com, not 10.0.0.{k % 250}. Key ab{k + 10**8}cd" for k in range(200)]
    docs = spark.createDataFrame(enumerate(known + [f"see {t} there" for t in private + others]), "doc_id long, text string")
    for training in (docs, docs.where("doc_id >= 200")):
        redacted = redact(docs, fit_span_model(training)).where("doc_id >= 200").orderBy("doc_id")
        kinds = ["PHONE", "EMAIL", "PHONE", "PHONE", "PHONE", "CARD"]
        assert [r.text for r in redacted.collect()] == [f"see [{k}] there" for k in kinds] + [f"see {t} there" for t in others]


def test_model_learns_from_every_document(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(pii, "fit_trees", lambda rows, **options: seen.append(rows) or BoostedTrees([]))
    # Made-up texts: each has one key, of the same format, that is no personal data.
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('key ab', 100000000 + id, 'cd') AS text")
    monkeypatch.setattr(pii, "stored", lambda df, name: seen.append(df.cache()) or df)
    fit_span_model(docs)
    counted = [df for df in seen if "n" in df.columns][0]
    assert counted.where("label = 0 AND f[1] = 9").agg({"n": "sum"}).first()[0] >= 30_000
    assert counted.where("label = 0 AND f[1] = 9").count() < 1_000

"""Find and redact personal data.

Exact patterns give the base spans: e-mail addresses, IP addresses, card numbers
and phone numbers. High-recall generators then propose further spans, which may
overlap. Boosted trees score these from their format and context; a calibrated
threshold selects those to add. The trees learn from base spans rewritten into usual
formats that no base pattern knows, against other usual numbers in the same places.
They run as SQL expressions inside the scan, so a document never leaves its row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whorl.llm.boosted_trees import BoostedTrees, fit_trees
from whorl.llm.text import evaluated, filled, stored

# A match may start where the last one ended or where no earlier character could
# have started it. With possessive repeats this finds the same leftmost matches as
# the plain patterns, in linear time and without deep recursion on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
# A text without such a part has no match: a quick test before the full search.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# Loose forms: a name and an @ before a letter, up to its last letter or digit, and digit groups with or without separators.
CANDIDATE = r"(?<![^\x20\x09-\x0D\"'<(\[,;:])[^\x20\x09-\x0D@\"'<>]{1,64}+(?<=[\p{L}\p{N}.+_-])@(?=\p{L})[^\x20\x09-\x0D@\"'<>]{1,254}[\p{L}\p{N}]|[+(]?[0-9](?:[\x20()./-]{0,3}[0-9]){6,40}+"
FEATURES = ["n_chars", "n_digits", "n_letters", "n_dots", "n_dashes", "n_blanks", "address", "dot_after_at",
            "plus", "bracket", "luhn", "octets", "glued_before", "glued_after",
            "n_slashes", "zero_first", "n_groups", "first_group", "second_group", "last_group", "longest_group"]
KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
# Spans gathered in one growing array.
RUN = 1_000


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    n = F.char_length(digits)
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0), lambda acc, i: acc + F.coalesce(
        F.when((n - i) % 2 == 1, doubled(F.substring(digits, i, F.lit(1)).cast("int")))
        .otherwise(F.substring(digits, i, F.lit(1)).cast("int")), F.lit(0)))
    return total % 10 == 0


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(IP_PARTS)
    digits = _digits(match)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.when(F.char_length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False))


def _pairs(text: Column, pattern: str, hint: str = "") -> Column:
    """All matches, each with the length of the text before it, and last the length of the rest; null without a match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    some = text.rlike(pattern) if not hint else F.contains(text, F.lit(hint)) & text.rlike(pattern)
    return F.when(some, F.arrays_zip(found.alias("match"), between.alias("gap")))


def _placed(pairs: str, valid=lambda match: F.lit(True)) -> Column:
    """The valid ones among the matches in column ``pairs`` as (start, end, match), in code points; null for null.

    A running sum over all lengths gives their places. An array grows by copying, so
    each holds at most ``RUN`` spans until all are joined.
    """
    def add(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + pair["gap"]
        end = begin + F.coalesce(F.char_length(pair["match"]), F.lit(0))
        new = F.array(F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match")))
        found, full = pair["match"].isNotNull() & valid(pair["match"]), F.size(acc["spans"]) >= RUN
        return F.struct(end.alias("at"),
                        F.when(~found, acc["spans"]).when(full, new).otherwise(F.concat(acc["spans"], new)).alias("spans"),
                        F.when(found & full, F.concat(acc["runs"], F.array(acc["spans"]))).otherwise(acc["runs"]).alias("runs"))

    spans = "array<struct<start:int,end:int,match:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"), F.array().cast(f"array<{spans}>").alias("runs"))
    return F.aggregate(pairs, start, add, lambda acc: F.flatten(F.concat(acc["runs"], F.array(acc["spans"]))))


def _kind_spans(kind: str, rank: int) -> Column:
    """The matches in column ``kind`` as spans."""
    spans = F.transform(kind, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.coalesce(spans, F.array().cast(SPANS))


def _base_spans(df: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``base``: valid pattern matches as (start, rank of the kind, end, kind), in order."""
    text = filled(F.col("text"))
    df = evaluated(df, keep, text=text, **{k: _pairs(text, PATTERNS[k], HINTS[k]) for k in KINDS})
    df = evaluated(df, [*keep, "text"], **{k: _placed(k, partial(_valid, k)) for k in KINDS})
    kind_spans = [_kind_spans(kind, rank) for rank, kind in enumerate(KINDS)]
    return evaluated(df, [*keep, "text"], base=F.sort_array(F.concat(*kind_spans)))


def _features(text: Column, span: Column) -> list[Column]:
    """Format and context of a candidate (start, end, match), in the order of ``FEATURES``."""
    match = span["match"]
    digits = _digits(match)
    number = lambda c: c.cast("double")
    count = lambda pattern: number(F.regexp_count(match, F.lit(pattern)))
    before = F.substring(text, span["start"], F.when(span["start"] > 0, 1).otherwise(0))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    glued = lambda c: number(c.rlike("[A-Za-z0-9_=]"))
    groups = F.array_remove(F.split(match, "[^0-9]+"), "")
    group = lambda k: number(F.coalesce(F.char_length(F.try_element_at(groups, F.lit(k))), F.lit(0)))
    return [number(F.char_length(match)), number(F.char_length(digits)), count("[A-Za-z]"), count("[.]"), count("-"),
            count("\\x20"), number(match.rlike("[\\p{L}\\p{N}.+_-]@\\p{L}")), number(match.rlike("@[^.]+[.][A-Za-z0-9]")),
            number(F.startswith(match, F.lit("+"))), number(F.contains(match, F.lit("("))),
            number(F.char_length(digits).between(12, 19) & _luhn(digits)), number(match.rlike(IP_PARTS)),
            glued(before), glued(after), count("/"), number(F.startswith(digits, F.lit("0"))),
            number(F.size(groups)), group(1), group(2), group(-1),
            number(F.coalesce(F.array_max(F.transform(groups, F.char_length)), F.lit(0)))]


def _overlaps(base: Column, span: Column) -> Column:
    return F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))


def _guess_kind(features: list[Column]) -> Column:
    """The kind that a candidate's format suggests."""
    value = dict(zip(FEATURES, features))
    return (F.when(value["address"] > 0, "email").when(value["octets"] > 0, "ip")
            .when((value["luhn"] > 0) & (value["zero_first"] == 0), "card").otherwise("phone"))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees over ``FEATURES`` and the score that a span must exceed."""

    trees: BoostedTrees
    threshold: float


def _candidates(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, which holds text, and ``candidates``: (start, end, f: the features)."""
    df = evaluated(evaluated(df, keep, pairs=_pairs(F.col("text"), CANDIDATE)), keep, found=_placed("pairs"))
    described = F.transform("found", lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"),
        F.array(*_features(F.col("text"), c)).alias("f")))
    return evaluated(df, keep, candidates=described)


def _draw(span: Column, salt: str, low: int, high: int) -> Column:
    """A whole number from ``low`` to ``high`` that depends on the span's text only."""
    return F.pmod(F.xxhash64(span, F.lit(salt)), F.lit(high - low + 1)) + low


def _other_formats(kind: Column, span: Column) -> Column:
    """A base span's data in usual formats that its base pattern doesn't find."""
    digits = _digits(span)
    ten = F.substring(F.concat(F.lit("2"), digits), -10, 10)
    area, middle, end = F.substring(ten, 1, 3), F.substring(ten, 4, 3), F.substring(ten, 7, 4)
    # A trunk zero, an area code of two to four digits and a number of five to eight.
    code = F.concat(F.lit("0"), _draw(span, "first", 1, 9).cast("string"), F.substring(digits, F.lit(3), _draw(span, "code", 1, 3).cast("int")))
    local = F.substring(F.concat(digits, digits), F.lit(5), _draw(span, "local", 5, 8).cast("int"))
    pairs = F.regexp_replace(F.concat(F.lit("0"), F.substring(ten, 2, 9)), "(..)(?=.)", "$1 ")
    phone = F.array(
        F.concat(F.lit("("), area, F.lit(") "), middle, F.lit("-"), end), F.concat_ws("-", area, middle, end),
        F.concat_ws(" ", area, middle, end), F.concat_ws(".", area, middle, end),
        F.concat(F.lit("("), code, F.lit(") "), local), F.concat_ws("/", code, local), F.concat_ws("-", code, local),
        F.concat_ws(" ", code, local), F.concat(code, local), pairs, F.translate(pairs, " ", "."),
        F.concat(F.lit("00"), F.regexp_replace(span, "[^0-9]+", " ").substr(F.lit(2), F.lit(40))))
    name, host = F.substring_index(span, "@", 1), F.substring_index(span, "@", -1)
    letters = lambda c: F.regexp_replace(c, "[0-9]+", "")
    email = F.array(*[F.concat(who, F.lit("@"), where) for who in (name, letters(name)) for where in (
        F.lit("localhost"), F.substring_index(host, ".", 1), letters(F.substring_index(host, ".", 1)), F.concat(F.lit("b\u00fc"), host))])
    fours = lambda gap: F.regexp_replace(digits, "(.{4})(?=.)", f"$1{gap}")
    card = F.array(fours("."), fours("  "), fours(" - "), fours("/"))
    return F.when(kind == "phone", phone).when(kind == "email", email).when(kind == "card", card)


def _other_numbers(kind: Column, span: Column) -> Column:
    """What else often stands in such places: dates, amounts, decimals, book and version numbers, code with an @."""
    year, month, day = (_draw(span, "year", 1900, 2099).cast("string"), F.lpad(_draw(span, "month", 1, 12).cast("string"), 2, "0"),
                        F.lpad(_draw(span, "day", 1, 28).cast("string"), 2, "0"))
    amount = F.substring(_draw(span, "amount", 10**10, 10**11 - 1).cast("string"), F.lit(1), _draw(span, "length", 7, 11).cast("int"))
    grouped = F.regexp_replace(amount, "(?<=[0-9])(?=(?:[0-9]{3})+$)", " ")
    some = lambda k: F.substring(amount, 1, k)
    wrong = F.concat(_draw(span, "start", 0, 9).cast("string"), F.substring(F.concat(amount, amount), 1, 14), F.lit("0"))
    wrong = F.when(_luhn(wrong), F.concat(F.substring(wrong, 1, 15), F.lit("1"))).otherwise(wrong)
    numbers = F.array(
        F.concat_ws("-", year, month, day), F.concat_ws(".", day, month, year), F.concat_ws("/", month, day, year),
        F.concat_ws("/", year, month, day), F.concat(year, month, day), F.concat(F.concat_ws("-", year, month, day), F.lit(" "), day),
        F.concat(year, F.lit("-"), year), amount, amount, grouped, F.translate(grouped, " ", "."), F.concat(amount, F.lit("."), day),
        F.concat(grouped, F.lit("."), day), F.concat(some(1), F.lit("."), amount), F.concat(F.lit("0."), amount),
        F.concat(F.lit("978-"), some(1), F.lit("-"), some(2), F.lit("-"), some(6), F.lit("-"), some(1)),
        F.concat_ws(".", _draw(span, "octet", 256, 999).cast("string"), month, some(3), day),
        wrong, wrong, F.regexp_replace(wrong, "(.{4})(?=.)", "$1 "))
    code = F.array(F.concat(some(2), F.lit("@"), some(3)), F.lit("HEAD@{1}"), F.lit("{{name}}@{{host}}"), F.lit("$USER@$HOST"),
                   F.lit("%s@%s"), F.concat(F.lit("lib@^"), some(1), F.lit("-"), some(2)))
    return F.when(kind == "email", F.concat(code, F.slice(numbers, 1, 6))).otherwise(numbers)


def _invented(documents: DataFrame, n: int = 1_000) -> DataFrame:
    """Invented lines with base spans and a key, so that there is a model for documents with few of them, too."""
    k = F.col("id").cast("string")
    number = F.substring(F.abs(F.xxhash64("id")).cast("string"), 1, 10)
    text = F.concat(F.lit("a +4"), F.substring(number, 1, 1), F.lit(" "), F.substring(number, 2, 9), F.lit(" b name"), k,
                    F.lit("@mail.example.com c 4111 1111 1111 1111 d e"),
                    F.substring(F.reverse(number), F.lit(1), (7 + F.col("id") % 4).cast("int")), F.lit("f"))
    return documents.sparkSession.range(n).select(text.alias("text"))


def _examples(documents: DataFrame) -> DataFrame:
    """Rows of label, f and ``part`` (0 to 3, to hold some out) for the trees.

    Candidates that stand free but match no base pattern may be personal data, so
    they are no examples. Those inside longer words, such as keys, are counterexamples.
    """
    found = _candidates(_base_spans(documents, []), ["text", "base"])
    glued = lambda c: F.get(c["f"], F.lit(FEATURES.index("glued_before"))) + F.get(c["f"], F.lit(FEATURES.index("glued_after"))) > 0
    inside = F.filter(F.coalesce("candidates", F.array().cast("array<struct<start:int,end:int,f:array<double>>>")),
                      lambda c: glued(c) & ~_overlaps(F.col("base"), c))
    cut = lambda start, n: F.substring(F.col("text"), start, n)
    places = F.transform("base", lambda s: F.struct(
        s["kind"].alias("kind"), cut(s["start"] + 1, s["end"] - s["start"]).alias("span"),
        cut(s["start"], F.when(s["start"] > 0, 1).otherwise(0)).alias("before"), cut(s["end"] + 1, F.lit(2)).alias("after")))
    pieces = stored(evaluated(found, [], inside=F.transform(inside, lambda c: c["f"]), places=places)
                    .where((F.size("inside") > 0) | (F.size("places") > 0)), "span-places")
    part = lambda value: F.pmod(F.xxhash64(value), F.lit(4))

    place = pieces.select(F.inline("places"))
    pick = lambda values, n: F.transform(F.sequence(F.lit(1), F.lit(n)), lambda k: F.get(
        values, F.pmod(F.xxhash64("span", k), F.size(values)).cast("int")))
    label = lambda value, texts: F.transform(texts, lambda t: F.struct(F.lit(value).alias("label"), t.alias("new")))
    kind, span = F.col("kind"), F.col("span")
    made = evaluated(place, ["kind", "span", "before", "after"], same=_other_formats(kind, span), other=_other_numbers(kind, span))
    made = made.select("before", "after", F.inline(F.concat(
        F.when(F.col("same").isNull(), F.array().cast("array<struct<label:double,new:string>>")).otherwise(label(1.0, pick(F.col("same"), 4))),
        label(0.0, pick(F.col("other"), 4)))))
    made = made.select("label", F.char_length("before").alias("at"), F.char_length("new").alias("n"), F.concat("before", "new", "after").alias("text"))
    made = _candidates(made, ["label", "at", "n", "text"]).select("label", "at", "n", "text", F.explode("candidates").alias("c"))
    made = made.where((F.col("c.start") < F.col("at") + F.col("n")) & (F.col("at") < F.col("c.end")))
    return made.select("label", F.col("c.f").alias("f"), part("text").alias("part")).unionByName(
        pieces.select(F.explode("inside").alias("f")).select(F.lit(0.0).alias("label"), "f", part("f").alias("part")))


def fit_span_model(documents: DataFrame, max_false_rate: float = 0.001) -> SpanModel:
    """Train the trees on all documents.

    Examples of equal format are one row with their number, so the trees and the
    threshold count every example while the rows to train on hardly grow with the corpus.
    The threshold is the score that about ``max_false_rate`` of the held-out
    counterexamples exceed, and at least even odds.
    """
    examples = _examples(documents.select("text").unionByName(_invented(documents)))
    rows = stored(examples.groupBy("label", "f", "part").agg(F.count("*").alias("n")), "span-candidates")
    held_out = F.col("part") == 0
    trees = fit_trees(rows.where(~held_out), rounds=15, depth=4, weight="n")
    score = trees.column([F.get("f", F.lit(k)) for k in range(len(FEATURES))])
    clean = rows.where(held_out & (F.col("label") == 0)).select(score.alias("score"), "n")
    limit = clean.agg(F.percentile("score", 1 - max_false_rate, F.col("n")).alias("s")).first()["s"]
    return SpanModel(trees, float("inf") if limit is None else max(0.0, limit))


def find_spans(documents: DataFrame, keep: list[str], model: SpanModel) -> DataFrame:
    """``keep`` plus text, ``base`` and ``spans``: arrays of (start, rank, end, kind) in order.

    Ends are exclusive, places count code points. ``spans`` holds the base spans and
    those the model adds, which never overlap a base span. Null texts count as empty.
    """
    df = _candidates(_base_spans(documents, keep), [*keep, "text", "base"])
    value = lambda c: [F.get(c["f"], F.lit(k)) for k in range(len(FEATURES))]
    added = F.filter("candidates", lambda c: (model.trees.column(value(c)) > model.threshold) & ~_overlaps(F.col("base"), c))
    kind = lambda c: _guess_kind(value(c))
    rank = lambda c: F.array_position(F.array(*[F.lit(k) for k in KINDS]), kind(c)).cast("int") - 1
    extra = F.transform(added, lambda c: F.struct(c["start"].alias("start"), rank(c).alias("rank"),
                                                  c["end"].alias("end"), kind(c).alias("kind")))
    if not model.trees.trees:
        return df.select(*keep, "text", "base", F.col("base").alias("spans"))
    return evaluated(df, [*keep, "text", "base"],
                     spans=F.sort_array(F.concat("base", F.coalesce(extra, F.array().cast(SPANS)))))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def span_report(documents: DataFrame, model: SpanModel) -> DataFrame:
    """One row per document row: doc_id, base counts n_email to n_phone, base_sha256, spans."""
    found = find_spans(documents, ["doc_id"], model)
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *[count(k) for k in KINDS],
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace every span in ``text`` by its kind in brackets, as in ``[EMAIL]``.

    Overlapping spans become one mark. Other columns, null texts and texts without
    personal data stay as they are.
    """
    columns = documents.columns
    others = [c for c in columns if c != "text"]
    row = documents.select(F.struct(*others).alias("others"), "text", F.col("text").isNull().alias("no_text"))
    found = find_spans(row, ["others", "no_text"], model)

    def add(acc: Column, s: Column) -> Column:
        between = F.substring(F.col("text"), acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        mark = F.when(s["start"] >= acc["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.concat(acc["parts"], F.array(between, mark)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(F.col("text"), acc["at"] + 1, F.char_length("text")))
    text = F.when(~F.col("no_text"), F.when(F.size("spans") == 0, F.col("text")).otherwise(
        F.aggregate("spans", start, add, rest)))
    return found.select(*[F.col("others")[c].alias(c) for c in others], text.alias("text")).select(*columns)

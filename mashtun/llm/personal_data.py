"""Find personal data in documents: email and IP addresses, card and phone numbers.

Strict patterns give the base spans, which always stay. For what they miss,
generators of high recall propose spans, each as every kind it might be. A
model of boosted trees scores the proposals by their format and context. It
learns from the corpus itself: a proposal is an example of a kind if a base
span confirms it, and the features leave out the marks that the strict patterns
insist on, such as a leading plus. A threshold per kind, calibrated on all
proposals of the corpus, selects what is added.

Everything is made of DataFrame functions and Spark's own trees.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mashtun.llm.common import settled

KINDS = ("email", "ip", "card", "phone")

# A match starts where a run of its first characters starts, or where the last
# match ended. That is where the leftmost match begins in any case; saying so
# keeps long runs from being tried from every character. Possessive repeats
# (++) keep long matches from using up the stack and end at the same place.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NUMBER = r"(?<![0-9A-Za-z])[(+]?[0-9](?:[\x20().:/-]{0,3}[0-9]){6,}+"
# Every address has this, and every number a digit; other texts are not searched.
AT = r"(?:\x20?@\x20?|\x20?[\[(]at[\])]\x20?|\x20at\x20)"
ADDRESS = (rf"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++{AT}"
           r"[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++")
CONTEXT = {
    "email": r"mail|contact|write to", "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|credit|debit|payment", "phone": r"phone|tel|call|fax|mobile|cell",
}
CONTEXT_CHARACTERS = 30

SPAN = "struct<kind:string,start:int,end:int>"
FOUND = "struct<start:int,end:int,value:string>"
TRAINING_EXAMPLES = 20_000
UNCONFIRMED_WEIGHT = 0.2
PRECISION = 0.9
# What only an international phone number has before the rest.
COUNTRY_CODE = r"^\+[0-9]{1,3}(?=[^0-9])[\x20.-]?"


def _matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern as an array of start, end and value, in code points.
    The text between matches, which ``split`` gives, tells where they lie."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{FOUND}>").alias("found"))

    def step(state: Column, x: Column) -> Column:
        at = state["at"] + F.length(x["gap"])
        end = at + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(at.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    located = F.aggregate(steps, start, step, lambda s: s["found"])
    return F.when(F.size(found) > 0, F.filter(located, lambda x: x["value"].isNotNull())).otherwise(start["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn's check: from the right, every second digit counts double."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return (F.length(digits) > 0) & (F.aggregate(F.sequence(F.lit(0), F.greatest(F.length(digits) - 1, F.lit(0))), F.lit(0), add) % 10 == 0)


def _is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(14, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _in_order(spans: Column) -> Column:
    """Spans by start, then kind as listed in KINDS."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).cast("int")
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """Spans that the strict patterns find, per kind from the left without
    overlap. A match that fails its check is dropped, not tried again."""
    none = F.array().cast(f"array<{SPAN}>")

    def of(kind: str) -> Column:
        valid = F.filter(_matches(text, BASE_PATTERNS[kind]), lambda m: _is_valid(kind, m["value"]))
        found = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(text.rlike("@" if kind == "email" else "[0-9]"), found).otherwise(none)

    return _in_order(F.concat(*map(of, KINDS)))


def _proposals(rows: DataFrame) -> DataFrame:
    """One row per proposed span and kind, with its features."""
    text, none = F.col("text"), F.array().cast(f"array<{FOUND}>")
    numbers = F.when(text.rlike("[0-9]"), _matches(text, NUMBER))
    addresses = F.when(text.rlike(AT), _matches(text, ADDRESS))
    as_kinds = lambda found, kinds: F.flatten(F.transform(F.coalesce(found, none), lambda m: F.array(*[
        F.struct(F.lit(k).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")) for k in kinds])))
    spans = F.explode(F.concat(as_kinds(numbers, KINDS[1:]), as_kinds(addresses, KINDS[:1])))
    rows = rows.select("row", "text", "base", spans.alias("s")).select("row", "base", "s.*", F.lower(F.substr(
        text, F.greatest(F.col("s.start") - CONTEXT_CHARACTERS + 1, F.lit(1)), F.least(F.col("s.start"), F.lit(CONTEXT_CHARACTERS)))).alias("before"))

    rows = rows.withColumn("value", F.regexp_replace("value", COUNTRY_CODE, ""))
    value, groups = F.col("value"), F.split(F.regexp_replace("value", "^[^0-9]+", ""), "[^0-9]+")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    sizes = F.transform(groups, lambda g: F.length(g))
    features = {
        "length": F.length(value), "digits": F.length(_digits(value)), "groups": F.size(groups),
        "longest": F.array_max(sizes), "shortest": F.array_min(sizes), "last": F.element_at(sizes, -1),
        "dots": count(r"\."), "dashes": count("-"), "blanks": count(r"\x20"), "brackets": count(r"[()\[\]]"), "other": count("[:/]"),
        "luhn": passes_luhn(_digits(value)), "bytes": F.forall(groups, lambda g: F.coalesce(g.try_cast("double") <= 255, F.lit(False))),
    }
    features |= {f"near_{k}": F.col("before").rlike(p) for k, p in CONTEXT.items()}
    # Each kind has features of its own, so that one split can speak of the format of one kind.
    features = {f"{k}_{n}": F.when(F.col("kind") == k, c.cast("double")) for k in KINDS for n, c in features.items()}
    confirmed = F.exists("base", lambda b: (b["kind"] == F.col("kind")) & (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    free = ~F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    rows = rows.select("row", "kind", "start", "end", confirmed.cast("double").alias("label"), free.alias("free"),
                       F.when(free, UNCONFIRMED_WEIGHT).otherwise(1.0).alias("weight"),
                       *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in features.items()])
    columns = list(features)
    return VectorAssembler(inputCols=columns, outputCol="features").transform(rows).drop(*columns)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with the score from which a proposal of each kind counts."""

    trees: GBTClassificationModel | None = None
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, proposals: DataFrame) -> DataFrame:
        return self.trees.transform(proposals).withColumn("score", vector_to_array("probability")[1])

    def select(self, proposals: DataFrame) -> DataFrame:
        """Proposals that clear their threshold and touch no base span. From left to
        right, one that overlaps the last one kept replaces it if its score is better."""
        limit = reduce(lambda c, k: F.when(F.col("kind") == k, self.thresholds[k]).otherwise(c), self.thresholds, F.lit(2.0))
        rows = self.score(proposals.filter("free")).filter(F.col("score") >= limit)
        rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
        best = rows.groupBy("row", "start", "end").agg(F.max(F.struct("score", -rank, "kind")).alias("best"))
        spans = best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "best.score", "best.kind"))).alias("spans"))

        def keep(kept: Column, s: Column) -> Column:
            last = F.try_element_at(kept, F.lit(-1))
            apart = F.coalesce(last["end"] <= s["start"], F.lit(True))
            better = F.concat(F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))), F.array(s))
            return F.when(apart, F.concat(kept, F.array(s))).when(s["score"] > last["score"], better).otherwise(kept)

        kept = F.explode(F.aggregate("spans", F.slice("spans", 1, 0), keep)).alias("s")
        return spans.select("row", kept).select("row", F.struct("s.kind", "s.start", "s.end").alias("span"))


def _even_shares(sizes: dict, total: int) -> dict:
    """Share of each group to take for about ``total`` rows, as evenly as the sizes allow."""
    shares = {}
    for i, group in enumerate(sorted(sizes, key=sizes.get)):
        taken = min(sizes[group], total // (len(sizes) - i))
        shares[group], total = taken / sizes[group], total - taken
    return shares


def fit_span_model(proposals: DataFrame, precision: float = PRECISION, examples: int = TRAINING_EXAMPLES) -> SpanModel:
    """Fit the trees on about ``examples`` proposals, chosen by hash and spread
    over kinds and labels, so that rare ones are among them. All proposals then
    tell the lowest score at which each kind is as precise as asked. Kinds that
    never are add nothing, nor does a corpus without examples of both sorts."""
    sizes = {(r["kind"], r["label"]): r["count"] for r in proposals.groupBy("kind", "label").count().collect()}
    if len({label for _, label in sizes}) < 2:
        return SpanModel()
    share = F.lit(0.0)
    for (kind, label), part in _even_shares(sizes, examples).items():
        share = F.when((F.col("kind") == kind) & (F.col("label") == label), part).otherwise(share)
    draw = F.pmod(F.xxhash64("row", "start", "end", "kind"), F.lit(1 << 40)) / (1 << 40)
    sample = settled(proposals.filter(draw < share).select("label", "weight", "features"))
    model = SpanModel(GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="weight").fit(sample))
    percent = F.least(F.floor(F.col("score") * 20) * 5, F.lit(95)).alias("percent")
    steps = model.score(proposals).filter("score >= 0.5").groupBy("kind", percent).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
    thresholds, right, every = {}, Counter(), Counter()
    for r in sorted(steps.collect(), key=lambda r: -r["percent"]):
        right[r["kind"]] += r["right"]
        every[r["kind"]] += r["all"]
        if right[r["kind"]] >= precision * every[r["kind"]]:
            thresholds[r["kind"]] = r["percent"] / 100
    return SpanModel(model.trees, thresholds)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: doc_id, ``base`` (spans of the strict
    patterns) and ``spans`` (with those that the model adds), each an array of
    kind, start and end in code points, sorted by start.

    Every row with a doc_id gives one row; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.filter("doc_id is not null").select("doc_id", text.alias("text"))
    rows = rows.withColumns({"base": base_spans(F.col("text")), "row": F.struct("doc_id", F.xxhash64("text").alias("text"))})
    marked = rows.filter(F.col("text").rlike(f"[0-9]|{AT}"))
    proposals = settled(_proposals(marked).distinct())
    model = fit_span_model(proposals)
    if not model.thresholds:
        return rows.select("doc_id", "base", F.col("base").alias("spans"))
    added = model.select(proposals).groupBy("row").agg(F.collect_list("span").alias("added"))
    found = rows.select("doc_id", "row", "base").join(added, "row", "left")
    none = F.array().cast(f"array<{SPAN}>")
    return found.select("doc_id", "base", _in_order(F.concat("base", F.coalesce("added", none))).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; where
    spans overlap, the first names the gap."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        before = F.substr(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], before, F.lit("<"), s["kind"], F.lit(">"))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))

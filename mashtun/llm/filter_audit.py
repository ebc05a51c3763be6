"""How text filters interact when they are applied one after another.

Every document gets one bit for each filter it fails. The counts of all
combinations of bits say what any order of the filters keeps and removes at each
step, so no order is ever run.

Filters on a document alone are SQL conditions. One more filter fails the
copies of a text: a left semi join finds the documents for which another has the
same hash, the same text and a smaller doc_id.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mashtun.llm.common import join_groups, settled
from mashtun.operators.joins import DEFAULT_BROADCAST_ROWS

# Copies of a text that one task compares with its first document.
COPIES_TOGETHER = 64

# Conditions, as SQL, under which a document fails; ``words`` lists its words.
WORDS = r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)"
TEXT_FAILURES = {
    "A": "size(words) < 50",
    "B": "100 * size(array_distinct(words)) < 65 * size(words)",
    "C": "100 * (length(text) - length(regexp_replace(text, '[A-Z]+', ''))) > 5 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
COPY_FAILURE = "E"


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every row whose text a row with a smaller doc_id has too.

    Only texts whose hash repeats are compared. The copies of one text are spread
    over tasks, each of which gets the text's first document.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    repeated = settled(hashed.groupBy("hash").agg(F.count("*").alias("copies")).filter("copies > 1"))
    if repeated.count() <= DEFAULT_BROADCAST_ROWS:
        texts = hashed.join(F.broadcast(repeated), "hash")
    else:
        texts = join_groups(hashed, repeated, "hash", "copies", docs.count()).filter("copies > 1")
    parts = F.ceil(F.col("copies") / COPIES_TOGETHER).cast("int")
    first = texts.groupBy("hash", "text", "copies").agg(F.min("doc_id").alias("doc_id"))
    first = first.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).alias("first")
    texts = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)).alias("later")
    same = [F.col(f"later.{c}") == F.col(f"first.{c}") for c in ("hash", "text", "part")]
    return texts.join(first, [*same, F.col("first.doc_id") < F.col("later.doc_id")], "left_semi").select("doc_id")


def audit_filters(
    docs: DataFrame, labels: DataFrame, failures: Mapping[str, str] = TEXT_FAILURES, copy_failure: str = COPY_FAILURE
) -> DataFrame:
    """What each filter does in each order of the filters, per source.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic;
    ``failures`` gives a letter and a condition per filter. One row per ``part``
    (a source), ``filter_order`` and ``step``, with the documents ``kept`` after
    the step, ``removed`` in it, ``redundant`` (failing its filter, but removed
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (labelled so and removed in it), and ``shapley``: what the
    filter removes, summed over all orders.

    A null text or source counts as empty. Rows without a doc_id are left out, and
    rows that share one count as a single document, which fails what any of them
    fails, in the greatest of their sources. Labels without a document count for
    nothing. An empty table gives no rows.
    """
    letters = [*failures, copy_failure]
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    rows = docs.filter("doc_id is not null").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failed = sum((F.when(F.expr(fails), bit[letter]).otherwise(0) for letter, fails in failures.items()), F.lit(0))
    found = rows.withColumn("words", F.expr(WORDS)).select("doc_id", "part", failed.alias("failed"))
    found = found.unionByName(later_copies(rows).withColumn("failed", F.lit(bit[copy_failure])), allowMissingColumns=True)
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    found = found.unionByName(marks, allowMissingColumns=True).groupBy("doc_id").agg(
        F.max("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("good").alias("good"), F.max("toxic").alias("toxic"))

    combinations = found.filter("part is not null").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # passing.n[s] counts the documents that pass all filters whose bits s has.
    subsets = range(1 << len(letters))
    passing = combinations.groupBy("part").agg(*[
        F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) == 0, F.col(c)).otherwise(0)) for s in subsets]).alias(c)
        for c in ("n", "good", "toxic")
    ])

    def removed(count: str, before: int, own: int) -> Column:
        return F.col(count)[before] - F.col(count)[before | own]

    def over_all_orders(own: int) -> Column:
        """Weigh each set of earlier filters by the orders that put just them before."""
        others = [s for s in subsets if not s & own]
        orders = lambda s: factorial(s.bit_count()) * factorial(len(letters) - 1 - s.bit_count())
        return sum((orders(s) * removed("n", s, own) for s in others), F.lit(0))

    all_bits = (1 << len(letters)) - 1
    per_filter = passing.select(
        "*",
        F.array(*[removed("n", 0, b) for b in bit.values()]).alias("fails"),
        F.array(*[removed("n", all_bits - b, b) for b in bit.values()]).alias("alone"),
        F.array(*[over_all_orders(b) for b in bit.values()]).alias("shares"),
    )
    steps = []
    for order in permutations(letters):
        before = 0
        for step, letter in enumerate(order, 1):
            steps.append(F.struct(
                F.lit("".join(order)).alias("filter_order"), F.lit(step).alias("step"), F.lit(letters.index(letter)).alias("own"),
                F.lit(before).alias("before"), F.lit(before | bit[letter]).alias("after")))
            before |= bit[letter]
    steps = per_filter.select("*", F.explode(F.array(*steps)).alias("at")).select("*", "at.*")
    lost = lambda count: F.expr(f"{count}[before] - {count}[after]")
    return steps.select(
        "part", "filter_order", "step", F.expr("n[after]").alias("kept"), lost("n").alias("removed"),
        (F.expr("fails[own]") - lost("n")).alias("redundant"), F.expr("alone[own]").alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), F.expr("shares[own]").alias("shapley"))

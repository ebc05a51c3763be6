"""Samples that hold an exact share of each class."""

from collections import Counter

from mashtun.operators.sampling import exact_stratified_sample


def test_each_class_gives_its_fraction_to_the_row(spark):
    sizes = {"A": 3001, "a": 10, "b": 1, "c": 2, None: 7}
    rows = [(i, c) for i, c in enumerate(c for c, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "row_id long, style string")
    found = exact_stratified_sample(df.repartition(2), "style", 0.65).collect()
    assert Counter(r.style for r in found) == {c: int(n * 0.65 + 0.5) for c, n in sizes.items()}
    assert len({r.row_id for r in found}) == len(found)
    assert {r.row_id for r in found} == {r.row_id for r in exact_stratified_sample(df.repartition(7), "style", 0.65).collect()}
    assert exact_stratified_sample(df, "style", 1.0).count() == len(rows)
    assert exact_stratified_sample(df.limit(0), "style", 0.5).count() == 0

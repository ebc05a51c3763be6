"""mashtun: Spark-native analytics for home-brewing recipe tables.

The package cleans raw recipe exports, builds keyed recipe tables with
last-row-wins upserts and range deletes, searches and classifies recipes by
name, style, strength, bitterness and colour, computes style and
brewing-method statistics, clusters recipe measures with k-means and
bisecting k-means, and tunes a decision tree that predicts the style.

Layers:

* ``mashtun.functions`` - Column expressions (unit conversions, bands, parsing).
* ``mashtun.operators`` - reusable DataFrame operators (keyed tables, ordinals,
  aggregates, joins, sampling).
* ``mashtun.sources`` - readers, writers and the table store.
* ``mashtun.plans`` - the recipe workloads, DataFrame in, DataFrame out.
* ``mashtun.jobs`` - the same workloads as ``(spark, data_dir)`` entry points.
* ``mashtun.streaming`` - continuous cleaning and keyed-table maintenance.
"""

__version__ = "0.1.0"

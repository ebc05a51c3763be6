"""Operations that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``mashtun.llm.jobs``
has the ``(spark, data_dir)`` entry points that apply them to whole tables.
The package only imports general helpers of the library, and nothing else in
the library imports it.
"""

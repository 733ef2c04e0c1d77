"""Preparing text corpora for language-model training: tokenizing, filtering, deduplicating, packing.

Every operator takes and returns DataFrames whose rows Spark partitions and shuffles; numpy and
Arrow work on one batch at a time inside a task. ``tablesync.llm.jobs`` applies the operators to
exported tables.
"""

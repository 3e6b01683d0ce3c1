"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames with at least ``doc_id`` and ``text`` and
ignores other columns, whatever their names. Heavy text work runs in Arrow
batches inside Spark tasks; Spark partitions, shuffles and joins the rest.
"""

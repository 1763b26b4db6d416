"""Operators for preparing language-model training data.

Each module holds one operator with its own interface plus a thin query
function ``(spark, data_dir)`` that applies it to a whole stored table. Text
columns may be null, empty or very long; every module states what it returns
for such rows.
"""

"""Operators that prepare text for training language models: filter, deduplicate, mix, format and tokenize.

Each operator takes the names of its input columns and ignores all others. Added columns replace
existing columns of the same name, as with ``withColumn``.
"""

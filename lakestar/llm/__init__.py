"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to an input folder's tables.  Texts are always processed whole.
Work inside tasks runs over Arrow batches cut into blocks of bounded size, so a
task's memory does not depend on the number or the length of the rows it reads.
"""

"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenisation.

Operators take and return DataFrames. Row-level operators preserve all input rows and columns,
except that an output column overwrites any input column with the same name.
"""

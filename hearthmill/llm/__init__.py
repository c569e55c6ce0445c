"""Operators that prepare a text corpus for language model training: filtering, deduplication, mixing and encoding.

All operators follow the same contract. They preserve input columns and append their own, replacing any input
column with the same name. Every input row gets a result, including duplicate rows and rows with a null id.
Empty input produces an empty result with the usual schema.
"""

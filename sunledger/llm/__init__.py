"""Operators that prepare a text corpus for language model training.

They score, deduplicate, decontaminate, shard, tokenize and pack documents. `queries` applies each operator to a
directory of tables. The rest of the library does not depend on this package.
"""

"""Training-data preparation for language models, as Spark jobs.

Each module holds one operator over a table of documents (or embeddings):
quality rules and a trained quality classifier, near-duplicate and repeated-
passage removal, license detection, source mixing, sharding, token files and
sequence packing.  :mod:`churnwise.llm.queries` applies them to a folder of
Parquet tables.
"""

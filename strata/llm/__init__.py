"""Preparation of training text at corpus scale.

Operators over tables of documents, vectors and web pages: language
identification, nearest-neighbour search, quality resampling, byte-level BPE,
paragraph, line and document deduplication, benchmark decontamination, WARC
archives and shard placement.  Each lives in a module of its own and takes
DataFrames; ``jobs`` applies them to a folder of Parquet tables.
"""

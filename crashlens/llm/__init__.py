"""Preparing a text corpus for language-model training, as Spark jobs.

Quality rules, source mixing, near-duplicate and repeated-passage removal, secret and
personal-data scans, toxicity scoring, sharding, batch packing and vector search.  Each
module holds one operator that takes DataFrames; ``jobs`` has one function per query over
a folder of Parquet tables.
"""

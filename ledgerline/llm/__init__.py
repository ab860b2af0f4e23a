"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation with a general DataFrame interface;
`corpus_jobs` applies them to a folder of tables.
"""

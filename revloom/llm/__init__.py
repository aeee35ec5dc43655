"""Training corpus preparation: filtering, deduplication, token counting, packing and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and process texts in full.
A task holds a few megabytes of text at a time, or a single text if that is larger. Reused intermediate results
are materialized under ``spark.checkpoint.dir``, so losing an executor only reruns its in-flight tasks.
"""

"""Built-in queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains any of ``feed_lines``, ``card_feed``, ``bank_feed``, ``topic_messages``, ``stored_transactions``
and ``stored_summaries`` as ``<name>.parquet``, and is never modified. A query that runs a job creates a new working
directory for it on the cluster's shared storage and returns the output written there.
"""

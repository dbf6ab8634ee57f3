"""Named jobs over the stored tables; each takes (spark, root, ...) and returns a DataFrame.

``root`` is the folder holding the Parquet tables (``click_messages``,
``window_counts_log``, ``page_catalog``, ``reviewed_users``, ``events``).
"""

"""Jobs: each takes (spark, data_dir) and returns the DataFrame it computes.

``data_dir`` holds the stored tables (``reviews.parquet``,
``review_files.parquet``, ``stop_words.parquet``). Jobs that write outputs
write them under the shared folder named by the session (see
:func:`sentiforge.session.shared_root`).
"""

"""Named queries: functions of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder holding one Parquet table per input name
(``text_lines.parquet``, ``page_train.parquet``, ``ratings.parquet`` ...).
"""

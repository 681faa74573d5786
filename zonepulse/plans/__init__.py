"""Named jobs: each takes (spark, base_dir) and returns its result DataFrame.

``base_dir`` is the folder holding the landed tables (ride_messages,
surge_log, legacy_log_lines), one Parquet dataset per table.
"""

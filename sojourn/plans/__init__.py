"""Query plans over a folder of input tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds
``nest_visits``, ``site_treatments`` and ``site_climate`` as Parquet, and
returns a lazy DataFrame. Jobs that write tables put them in the versioned
store under the session's work folder (see ``sojourn.sources.store``).
"""

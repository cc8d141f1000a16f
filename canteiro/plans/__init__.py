"""Business jobs. Each module builds DataFrame plans from landed tables.

Functions named after a report take ``(spark, base_dir, ...)``, read the tables they need
from ``base_dir`` and return one DataFrame. ``*_tables`` functions return every table a job
produces, for ``canteiro.sources.sinks.write_tables``.
"""

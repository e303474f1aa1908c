"""Job and report definitions.

Each module contains DataFrame transformations that implement the logic, and ``@job`` functions that
take ``(spark, data_dir)`` and read the inputs. Jobs that publish tables also take ``out_dir``, the
warehouse directory. Sibling ``*_sql.py`` modules provide independent DuckDB reference queries.
"""

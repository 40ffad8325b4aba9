"""Jobs: each reads the input tables under a root folder and returns its result.

A job takes ``(spark, root)``; ``root`` is the folder holding ``measurements``,
``doc_files`` and ``questions`` as Parquet. Jobs that own tables write them to
the session catalog before returning.
"""

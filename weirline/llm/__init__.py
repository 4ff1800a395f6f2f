"""Operators that prepare text corpora for training language models.

Each module defines one operator (a DataFrame-to-DataFrame function) and a query that takes
``(spark, data_dir)`` and applies it to a full table. Nothing else in the library depends on this
package. See ``README.md`` in this directory for usage.
"""

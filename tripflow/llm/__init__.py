"""Text corpus preparation for training: cleaning, deduplication, mixing and sharding.

Operators take a DataFrame with at least a bigint `doc_id` and a `text` column. They select only the
columns they need, so extra columns never cause name collisions. Null text is treated as an empty
string, and empty input produces empty output. Nothing else in the library imports this package.
"""

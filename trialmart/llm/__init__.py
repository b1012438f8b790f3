"""Operators that turn a large text corpus into training data. Nothing else in the library depends on them.

All operators follow these conventions:

- An operator reads only its documented input columns and returns its own output columns, so extra input
  columns never cause name collisions.
- Texts are never truncated. Null text is treated as empty. Empty input produces an empty result.
- Results do not depend on input partitioning. All randomness is determined by a `seed`.
- Intermediate state is written to `spark.checkpoint.dir`, so losing an executor only requires retrying its tasks.
"""

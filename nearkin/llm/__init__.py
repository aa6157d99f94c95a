"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Its operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* An operator that adds columns returns one row per input row, including duplicates, and preserves the other columns.
  An input column with the same name as an added column is overwritten.
* Empty input produces an empty result with the usual schema.
* Randomness is derived by hashing the data with a seed, so reruns and task retries are deterministic.
"""

"""Training-data operators for large text corpora: sharding, archives, personal data,
tokens, quality, deduplication and source mixing.

Every operator takes and returns DataFrames.  Text-heavy steps work on whole Arrow
batches with numpy (``texts``); whatever is gathered across documents goes through
Spark shuffles of small keys, never through the driver.
"""

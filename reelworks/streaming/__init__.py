"""Streaming jobs. Each stores its checkpoint and published tables in a single state directory.

No job uses a watermark: arbitrarily late data must still be counted, so state never expires.
State is stored on disk in RocksDB, where it can grow beyond executor memory.
"""

"""Tables maintained incrementally with Structured Streaming.

Phones can sync weeks late and late data must not be dropped, so no stream uses a watermark. State
is kept in RocksDB or in persisted tables, never on the executor heap.
"""

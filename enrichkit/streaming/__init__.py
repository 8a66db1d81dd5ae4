"""Structured Streaming jobs that keep results current as files land.

Every job keeps its progress (files already read, running aggregates) in
a checkpoint folder, so it can be stopped and restarted -- or run as a
series of ``availableNow`` triggers -- without losing or recounting input.
Outputs written from ``foreachBatch`` are either full rewrites of a
snapshot or per-batch folders keyed by the batch id, so a batch replayed
after a failure overwrites exactly what it wrote before.
"""

"""Structured Streaming consumers that maintain logs, counters and replicas.

None of them uses a watermark, because late entries must never be dropped. State is stored in
Parquet tables rather than executor memory, except for one counter per parent.
"""

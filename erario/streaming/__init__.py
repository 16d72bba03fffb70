"""Structured Streaming jobs that update outputs as new files arrive.

No job uses a watermark, because pages can arrive weeks late and must still be processed. Every sink
is idempotent, so replaying a batch after a restart causes no data loss or duplicates.
"""

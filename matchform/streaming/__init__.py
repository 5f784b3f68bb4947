"""Streaming jobs that incrementally update tables as feed files arrive.

Corrections can arrive months late, so no job uses a watermark and late data is never dropped.
"""

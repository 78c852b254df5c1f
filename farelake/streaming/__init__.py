"""Structured Streaming versions of the jobs: silver enrichment, running
payment totals, hourly zone windows (watermarked or exact), row dedupe and
file landing from the download log.  Every query keeps its progress and
state in a checkpoint, so a restarted query neither loses nor repeats rows.
"""

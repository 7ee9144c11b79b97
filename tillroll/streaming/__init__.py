"""Incremental forms of the weekly jobs on Structured Streaming.

POS lines land as files in a folder as loads arrive; each stream picks them up
oldest first, keeps exact running sums in Spark's checkpointed state, and
upserts every changed key into a stored table.  A restart resumes from the
checkpoint: no line is lost or counted twice.
"""

"""Structured Streaming jobs. Each starter returns the running ``StreamingQuery``; every
query has a checkpoint location so a restart resumes where it stopped."""

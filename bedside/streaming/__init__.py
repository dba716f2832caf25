"""Structured Streaming jobs: census captures into the reading history, and the
export feed into the landed patient table and its flags."""

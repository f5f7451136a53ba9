"""Structured Streaming jobs that incrementally update tables as new rows arrive.

Study data can arrive months late and must not be dropped, so these jobs use no watermark. Their
results are independent of row order, micro-batch boundaries and restarts.
"""

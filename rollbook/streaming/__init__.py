"""Structured Streaming jobs that update tables as marks, enrolments and corrections arrive.

Marks can arrive months late and must still be counted, so these jobs do not use watermarks. Their
results are independent of batch boundaries, batch order and restarts.
"""

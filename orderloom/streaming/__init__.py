"""Structured Streaming jobs for the warehouse load and the mart, with the same results as the batch jobs.

No job sets an event-time watermark, because orders can arrive months late and must not be dropped.
"""

"""Structured Streaming jobs that read from the Bronze directories.

None uses a watermark: a review counts in the month it was written, however late it arrives.
"""

"""Structured Streaming jobs, with the same calling convention as the batch jobs.

Each job reads a log in ``input_dir``, incrementally updates tables in ``output_dir``, and resumes
from its checkpoint when restarted with the same ``output_dir``. No watermark is used: rows can
arrive arbitrarily late and must still be processed.
"""

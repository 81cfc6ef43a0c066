"""Structured Streaming jobs: continuous staging of job-cost postings and a
weekly hours table maintained from streamed timecards."""

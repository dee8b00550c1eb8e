"""Structured Streaming jobs that incrementally update their output tables.

Source rows can arrive weeks late and must all be processed, so no job sets a watermark. After a restart, each job
resumes from its checkpoint without losing or duplicating rows.
"""

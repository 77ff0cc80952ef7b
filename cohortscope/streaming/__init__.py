"""Structured Streaming jobs that incrementally update tables and segments as records arrive.

Each job stores its checkpoint in its output directory. Restarting with the same directory resumes
from that checkpoint without data loss or duplicates.
"""

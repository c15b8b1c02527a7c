"""Structured Streaming versions of the loads and reports.

Each job takes a streaming DataFrame (or a folder of arriving files), keeps
its progress and state in a checkpoint folder, and runs until the data that
is available has been processed (``availableNow``), so it can be scheduled
like a batch job and resumed after a stop without repeating or skipping rows.
"""

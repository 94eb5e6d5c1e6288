"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a lake, and returns a writer with a sink and checkpoint
configured but no trigger. Pass it to :func:`geostrata.streaming.runner.run_available_now` for a
scheduled run, or to :func:`geostrata.streaming.runner.start` to run indefinitely. All jobs resume
after a restart without data loss or duplicates.
"""

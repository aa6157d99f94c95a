"""Structured Streaming jobs that incrementally update tables as reviews and requests arrive.

Each job has a function that takes any streaming DataFrame and returns a `StreamJob`, and a `stream_*` function
that replays the site's stored table through it. Late data is always accepted, so no watermarks are used.
"""

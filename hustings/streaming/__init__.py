"""Structured Streaming jobs that incrementally update warehouse tables as files land in an inbox.

Each call processes the available data and returns; the next call resumes from the checkpoint.
A poll may correct arbitrarily old data, so no job uses a watermark.
"""

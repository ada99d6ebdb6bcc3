"""Structured Streaming jobs that incrementally update stored tables as lines and files arrive.

None of them uses a watermark, because late-arriving lines must never be dropped. Their results do not depend on
arrival order, micro-batch boundaries or restarts.
"""

"""Structured Streaming jobs that update tables incrementally as files arrive.

Late data is always processed, so no job uses a watermark, and results don't depend on micro-batch
order or size.
"""

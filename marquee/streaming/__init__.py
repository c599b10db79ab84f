"""Structured Streaming jobs that incrementally update warehouse tables.

Late data is never dropped, and results do not depend on micro-batch boundaries or order. Each
micro-batch is applied idempotently, so a stream can restart from its checkpoint without data loss
or duplicates.
"""

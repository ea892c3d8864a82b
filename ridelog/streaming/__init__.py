"""Structured Streaming jobs. Each ``start_*`` function returns its running query.

Jobs resume from their checkpoints without data loss or duplicates, and their output does not depend on input order or
micro-batch boundaries. Arbitrarily late messages must still be processed, so no job uses a watermark.
"""

"""Streaming entry points that incrementally update snapshot tables as input files arrive.

No job uses a watermark, because readings may be corrected weeks later and none may be dropped.
Micro-batch merges are idempotent and order-independent, so replaying a batch after a failure is
safe and the result does not depend on batch boundaries.
"""

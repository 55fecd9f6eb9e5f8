"""Tables updated incrementally from streams of responses, offers and requests.

Rows can be duplicated or arrive days late, and each must be counted exactly once, so no stream uses a watermark.
Instead, state is kept narrow and stored on disk, and each micro-batch writes only the keys it changed. Spark may
replay a micro-batch after a restart, so every batch handler is idempotent.
"""

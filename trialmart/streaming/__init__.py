"""Structured Streaming jobs whose results do not depend on micro-batch boundaries or arrival order.

Records can arrive arbitrarily late, so no job uses a watermark to drop late data unless configured to.
"""

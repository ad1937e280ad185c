"""Streaming jobs that update tables incrementally as data arrives.

Each job stores its checkpoint alongside its output, so it can be restarted with the same arguments,
and handles replayed batches idempotently. None uses a watermark: scraped data may arrive days late
and must still update the results for its event date.
"""

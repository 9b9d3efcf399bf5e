"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Restatements and quotes must be processed no matter how late they arrive, so no stream uses a watermark.
Unbounded state is stored in warehouse tables, and micro-batch merges are idempotent and order-independent.
The final tables are the same regardless of batch boundaries, replays or restarts.
"""

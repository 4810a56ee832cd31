"""Streaming jobs that update tables incrementally as data arrives.

No watermark is used, because corrections can arrive years late and must still be applied. Every
stream produces the same tables regardless of arrival order, batch boundaries and restarts.
"""

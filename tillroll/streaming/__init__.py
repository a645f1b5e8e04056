"""Streaming jobs that incrementally update stored tables as files arrive.

Postings can arrive months late and must not be dropped, so a watermark could never evict streaming
state. The jobs therefore keep their state in stored tables, and each micro-batch updates only the
affected keys.
"""

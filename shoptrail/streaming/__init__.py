"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late events are never dropped, so no job uses a watermark. State that grows with the number of
visitors, users or products is kept in the stored tables rather than on executors.
"""

"""Structured Streaming jobs that keep warehouse tables up to date from source streams.

Late-arriving rows are never dropped, so no job uses an event-time watermark. State that must be
retained indefinitely is stored in warehouse tables rather than in the executors' state store.
"""

"""Incremental jobs that process the data that has arrived since their last run and then stop.

No job uses a watermark, so late data is never dropped. State is persisted in tables, which adaptive query
execution can join and partition by key, rather than in a state store that would grow without bound.
"""

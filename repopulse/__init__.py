"""repopulse: per-language analytics over a feed of source-repository search results.

The library turns polled repository sightings into running per-language figures:
distinct repositories, recent pushes, mean stars and the most frequent description
words. Every job is a Spark DataFrame plan, so the same code serves a backfill over
landed tables and a Structured Streaming job over arriving feed lines.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]

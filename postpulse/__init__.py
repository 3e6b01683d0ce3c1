"""postpulse: forum-post analytics on Apache Spark.

Posts arrive from listing archives or message topics. The library ranks them
within each community, filters them by keyword, scores the sentiment of their
titles with a lexicon-and-rules scorer, and reports engagement per sentiment
label and message volume per minute, both as batch jobs and as Structured
Streaming jobs.
"""

__version__ = "0.1.0"

"""manchete: a Spark-native news pipeline.

Search responses land as JSON; they are parsed into an append-only bronze
table, deduplicated into a silver table, counted into gold tables by
publisher and keyword label, and the newest articles are rendered into
Markdown digests addressed to chat recipients.  Every step is a
``DataFrame -> DataFrame`` function, shared by batch jobs and Structured
Streaming.
"""

__all__ = ["schemas"]

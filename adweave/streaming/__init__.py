"""Tables kept current by Structured Streaming.

Rows arrive days late and all of them must count, so no stream has a watermark. What a stream has
to remember for ever is kept in Parquet stores rather than in executor state, which is used only
where it stays small. Each job keeps its tables and its checkpoint in one folder, works through the
files it has not seen, and returns its result table.
"""

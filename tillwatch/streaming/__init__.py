"""Structured Streaming jobs that maintain Parquet outputs with exactly-once semantics across restarts.

Messages can arrive weeks late and must still be counted, so no job uses a watermark. State therefore
never expires, and is stored so that the cost of a micro-batch does not grow with history:

* Totals per region and hour grow only with elapsed time and are held in Spark's state store.
* Per-purchase state is keyed state on disk, where each micro-batch looks up only its own keys.
* Totals per product and day are in a day-partitioned table, where each micro-batch reads only affected partitions.
"""

"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Charting can be corrected weeks later, so no job sets a watermark: late-arriving rows are always fully
processed, and results are independent of arrival order, batch sizes and restarts. Each call processes
the data that has arrived since the last call with the same ``output`` directory and returns the table.
If ``every`` is set to a trigger interval, such as '1 minute', the job runs until stopped instead.
"""

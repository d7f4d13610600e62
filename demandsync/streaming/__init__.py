"""Streaming jobs. Each ingests new files, maintains a table and resumes from its checkpoint.

Late data is never dropped, so there are no watermarks. Regardless of arrival order or micro-batch
boundaries, the final table matches the output of a batch job over all rows.
"""

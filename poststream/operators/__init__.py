"""Batch operators over DataFrames of posts, archive lines, topic records and
keyed-table writes."""

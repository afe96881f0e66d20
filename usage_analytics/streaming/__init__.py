"""Structured Streaming jobs over folders of arriving files.

Every job reads its folder with a fixed schema, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` into an epoch-keyed
changelog (see ``sinks``), so a restart resumes exactly once.
"""

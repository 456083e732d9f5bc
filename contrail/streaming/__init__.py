"""Structured Streaming jobs over landed flight and weather lines.

Every job reads a landing folder of line files with the file source, which
takes new files oldest first, and writes through an exactly-once sink: the
file sink's commit log, or ``foreachBatch`` writes keyed by batch id, which
a replayed batch that is committed is skipped. Progress and operator
state live in the job's checkpoint folder, so a restart resumes where the
last committed batch ended.
"""

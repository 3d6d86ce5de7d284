"""End-to-end jobs that read input paths and publish tables. Each returns its main stored table.

An input path points to headerless text or a Parquet table of numbered lines; see
:func:`tacitrec.sources.lines.read_lines`. Each input's typed and quarantine tables are also written
to the output directory. With ``strict``, a quarantined line fails the job before it publishes.
"""

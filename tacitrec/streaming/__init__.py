"""Streaming jobs that incrementally update tables from export lines, view events and requests.

Each ``start_*`` function takes a streaming DataFrame and an output folder, which holds both the
tables and the checkpoint. Restarting with the same folder resumes from the checkpoint. The results
never depend on batch boundaries, arrival order or restarts.
"""

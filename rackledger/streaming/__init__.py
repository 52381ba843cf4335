"""Structured Streaming jobs that watch directories for new files and incrementally update a table.

Each job is a class with `start`, which returns the running query, and `read`, which returns the table. Checkpoints are
stored under the job's target directory, so a restarted job resumes where it left off. No job uses a watermark, so late
records are never dropped.
"""

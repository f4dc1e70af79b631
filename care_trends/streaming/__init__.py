"""Structured Streaming jobs that process files as they arrive in a folder.

Each job takes a working directory for its checkpoints and output. By default, a call processes
all available files and returns; calling it again with the same directory resumes from the
checkpoint. No job uses a watermark, because late data must be processed however late it arrives.
"""

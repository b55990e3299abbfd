"""Streaming jobs that consume the speed and volume topics.

Each job reads a feed: either the recorded message tables replayed in arrival order (the default) or live topics.
It writes its checkpoint and output to its own directory under `work_dir`, resumes from there on restart,
and returns the stored output once the feed ends.
"""

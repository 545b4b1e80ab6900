"""Data sources: exports, staged files and replays."""

"""File sinks and directory layouts for change logs, topics, exports and run events."""

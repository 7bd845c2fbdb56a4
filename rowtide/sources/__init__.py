"""Change data sources: landed files, topics, JSON Lines and table snapshots."""

"""Models trained on a change log, for capacity planning and alerting."""

"""Models trained on historical rosters and availability answers."""

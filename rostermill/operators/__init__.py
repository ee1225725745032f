"""Generic DataFrame operators with no HR-specific logic; columns and bounds are parameters."""

"""Generic DataFrame operators with no housing-specific logic. Columns and limits are arguments."""

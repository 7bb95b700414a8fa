"""Writers: stores with keyed merges, and file exports."""

"""Community analysis: sample composition and relationships between samples and taxa."""

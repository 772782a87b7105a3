"""Machine learning models for samples, bins and contigs."""

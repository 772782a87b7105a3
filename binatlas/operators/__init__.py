"""DataFrame transformations on contigs, bins, genomes, deliveries and read sets."""

"""Parsing of GTDB lineages: `d__Bacteria;p__Bacillota;...;s__Bacillus subtilis`."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, struct, substring_index, when

# The seven taxonomic ranks, from broadest to most specific, mapped to their lineage prefixes.
RANK_PREFIXES = {
    "Domain": "d__",
    "Phylum": "p__",
    "Class": "c__",
    "Order": "o__",
    "Family": "f__",
    "Genus": "g__",
    "Species": "s__",
}
RANKS = tuple(RANK_PREFIXES)


def extract_rank_name(lineage: Column, rank: str) -> Column:
    """Extract the taxon name at `rank` from `lineage`.

    Uses the last token with the rank's prefix. Returns an empty string for a bare prefix and null
    if no token matches. Whitespace is not trimmed and prefixes are case-sensitive.
    """
    padded_lineage = concat(lit(";"), lineage.cast("string"))
    marker = ";" + RANK_PREFIXES[rank]
    after_last_marker = substring_index(padded_lineage, marker, -1)
    return when(
        padded_lineage.contains(marker), substring_index(after_last_marker, ";", 1)
    )


def split_lineage(lineage: Column | str) -> Column:
    """Parse `lineage` into a struct with one field for each of the seven ranks."""
    lineage = col(lineage) if isinstance(lineage, str) else lineage
    return struct(*[extract_rank_name(lineage, rank).alias(rank) for rank in RANKS])

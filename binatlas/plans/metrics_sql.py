"""DuckDB SQL equivalents of the queries in `binatlas.plans.metrics`."""

from binatlas.plans.coverage_sql import number

CONTIG_BIN_MAP_SQL = """
SELECT contig, bin AS mag_id FROM contig_bins WHERE contig IS NOT NULL AND bin IS NOT NULL
"""

BINNED_COVERAGE_SQL = f"""
SELECT rname, line_id, sample_id, endpos, numreads, mag_id
FROM contig_coverage JOIN ({CONTIG_BIN_MAP_SQL}) ON rname = contig
"""

CONTIG_LENGTH_SQL = f"""
SELECT rname AS contig, mag_id, max({number("endpos")}) AS length
FROM ({BINNED_COVERAGE_SQL})
GROUP BY 1, 2
"""

GENOME_SIZE_SQL = f"""
SELECT mag_id, count(*) AS contigs,
       TRY_CAST(trunc(coalesce(sum(length), 0)) AS BIGINT) AS genome_size
FROM ({CONTIG_LENGTH_SQL})
GROUP BY 1
"""

READS_PER_BIN_SQL = f"""
SELECT sample_id, mag_id, coalesce(sum({number("numreads")}), 0) AS reads_in_bin
FROM ({BINNED_COVERAGE_SQL})
WHERE sample_id IS NOT NULL
GROUP BY 1, 2
"""

READS_TOTAL_SQL = f"""
SELECT sample_id, sum(reads_in_bin) AS reads_total FROM ({READS_PER_BIN_SQL}) GROUP BY 1
"""

READS_WITH_TOTALS_SQL = f"""
SELECT *, sum(reads_in_bin) OVER (PARTITION BY sample_id) AS reads_total
FROM ({READS_PER_BIN_SQL})
"""

ABUNDANCE_PER_SAMPLE_SQL = f"""
SELECT *, reads_in_bin / nullif(reads_total, 0) AS relative_abundance FROM ({READS_WITH_TOTALS_SQL})
"""

ABUNDANCE_SUMMED_SQL = f"""
SELECT mag_id, coalesce(sum(relative_abundance), 0) AS relative_abundance
FROM ({ABUNDANCE_PER_SAMPLE_SQL})
GROUP BY 1
"""

POOLED_READS_SQL = f"""
SELECT *, reads_in_bin / nullif(sum(reads_in_bin) OVER (), 0) AS relative_abundance
FROM (
    SELECT mag_id, coalesce(sum({number("numreads")}), 0) AS reads_in_bin
    FROM ({BINNED_COVERAGE_SQL})
    GROUP BY 1
)
"""

ABUNDANCE_POOLED_SQL = f"SELECT mag_id, relative_abundance FROM ({POOLED_READS_SQL})"

BIN_METRICS_SQL = f"""
SELECT mag_id, genome_size, reads_in_bin, relative_abundance
FROM ({GENOME_SIZE_SQL}) JOIN ({POOLED_READS_SQL}) USING (mag_id)
"""

LENGTH_NORMALIZED_SQL = f"""
SELECT sample_id, mag_id, reads_per_kb,
       1e6 * reads_per_kb / sum(reads_in_bin) OVER (PARTITION BY sample_id) AS rpkm,
       1e6 * reads_per_kb / sum(reads_per_kb) OVER (PARTITION BY sample_id) AS tpm
FROM (
    SELECT *, 1000 * reads_in_bin / genome_size AS reads_per_kb
    FROM ({READS_PER_BIN_SQL}) JOIN ({GENOME_SIZE_SQL}) USING (mag_id)
    WHERE reads_in_bin > 0 AND genome_size > 0
)
"""

"""DuckDB SQL equivalents of the queries in `binatlas.plans.catalog`."""

from binatlas.functions.lineage import RANKS
from binatlas.operators.catalog import MAG_COLUMNS
from binatlas.plans.bins_sql import FIRST_BIN_SCORE_SQL, STUDY_OR_UNKNOWN
from binatlas.plans.coverage_sql import TYPED_COVERAGE_SQL
from binatlas.plans.metrics_sql import (
    ABUNDANCE_POOLED_SQL,
    ABUNDANCE_SUMMED_SQL,
    CONTIG_BIN_MAP_SQL,
    GENOME_SIZE_SQL,
)
from binatlas.plans.taxonomy_sql import ANNOTATIONS_SQL, RANK_LIST

_COLUMNS = ", ".join(f'"{name}"' for name in MAG_COLUMNS)
_INCOMPLETE_PREDICATE = " OR ".join(f'"{name}" IS NULL' for name in MAG_COLUMNS)
_MISSING_RANK_PREDICATE = " OR ".join(f'"{name}" IS NULL' for name in RANKS)
_MISSING_COLUMN_EXPRS = ", ".join(
    f"""if("{name}" IS NULL, '{name}', NULL)""" for name in MAG_COLUMNS
)


def _build_annotated_genomes_sql(abundance_sql: str) -> str:
    return f"""
    SELECT {_COLUMNS}, calls.line_id
    FROM ({GENOME_SIZE_SQL})
    LEFT JOIN ({abundance_sql}) USING (mag_id)
    LEFT JOIN (SELECT mag_id, bin_score FROM ({FIRST_BIN_SCORE_SQL})) USING (mag_id)
    LEFT JOIN ({ANNOTATIONS_SQL}) calls USING (mag_id)
    """


ANNOTATED_GENOMES_SQL = _build_annotated_genomes_sql(ABUNDANCE_SUMMED_SQL)

UNFILTERED_MAG_TABLE_SQL = f"SELECT {_COLUMNS} FROM ({ANNOTATED_GENOMES_SQL})"

MAG_TABLE_SQL = f"{UNFILTERED_MAG_TABLE_SQL} WHERE NOT ({_INCOMPLETE_PREDICATE})"

POOLED_MAG_TABLE_SQL = f"""
SELECT {_COLUMNS} FROM ({_build_annotated_genomes_sql(ABUNDANCE_POOLED_SQL)}) WHERE NOT ({_INCOMPLETE_PREDICATE})
"""

MAG_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY mag_id, line_id)::INT AS row_no, {_COLUMNS}
FROM ({ANNOTATED_GENOMES_SQL})
WHERE NOT ({_INCOMPLETE_PREDICATE})
QUALIFY row_no <= 5
"""

REJECTION_REPORT_SQL = f"""
SELECT count(*) AS total, count(*) FILTER ({_INCOMPLETE_PREDICATE}) AS removed,
       count(*) FILTER (bin_score IS NULL) AS no_score,
       count(*) FILTER (relative_abundance IS NULL) AS no_abundance,
       count(*) FILTER ({_MISSING_RANK_PREDICATE}) AS no_rank,
       count(*) FILTER (closest_reference_genome_id IS NULL) AS no_reference,
       count(*) FILTER (closest_reference_genome_ani IS NULL) AS no_ani
FROM ({UNFILTERED_MAG_TABLE_SQL})
"""

REJECTED_MAGS_SQL = f"""
SELECT *, concat_ws(',', {_MISSING_COLUMN_EXPRS}) AS missing_columns
FROM ({UNFILTERED_MAG_TABLE_SQL})
WHERE {_INCOMPLETE_PREDICATE}
"""

STUDY_CATALOG_SQL = f"""
SELECT {STUDY_OR_UNKNOWN} AS study_id, genomes.*
FROM ({MAG_TABLE_SQL}) genomes
LEFT JOIN ({FIRST_BIN_SCORE_SQL}) USING (mag_id)
LEFT JOIN sample_registry USING (sample_id)
"""

_INPUT_TABLES = ("contig_coverage", "contig_bins", "bin_summaries", "genome_taxonomy")
_SNAPSHOT_CTES = ", ".join(
    f"earlier_{name} AS (FROM {name} WHERE written_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')"
    for name in _INPUT_TABLES
)
_SNAPSHOT_ALIAS_CTES = ", ".join(
    f"{name} AS (FROM earlier_{name})" for name in _INPUT_TABLES
)
_GENOMES_SQL = f"""
SELECT mag_id, genome_size, bin_score, relative_abundance, list_sort(list(DISTINCT
    struct_pack({RANK_LIST}, closest_reference_genome_id, closest_reference_genome_ani))) AS calls
FROM ({MAG_TABLE_SQL})
GROUP BY 1, 2, 3, 4
"""
CATALOG_CHANGES_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT mag_id,
       CASE WHEN o.mag_id IS NULL THEN 'added' WHEN n.mag_id IS NULL THEN 'removed'
            WHEN o.genome_size <> n.genome_size OR o.bin_score <> n.bin_score OR o.calls <> n.calls
            THEN 'changed' ELSE 'same' END AS change_kind,
       o.genome_size <> n.genome_size AS size_changed, o.bin_score <> n.bin_score AS score_changed,
       o.calls <> n.calls AS annotation_changed,
       o.relative_abundance AS old_abundance, n.relative_abundance AS new_abundance
FROM (WITH {_SNAPSHOT_ALIAS_CTES} {_GENOMES_SQL}) o FULL JOIN ({_GENOMES_SQL}) n USING (mag_id)
"""

SPECIES_REPRESENTATIVES_SQL = f"""
SELECT Species, mag_id, bin_score, genome_size, count(*) OVER (PARTITION BY Species) AS genomes,
       sum(relative_abundance) OVER (PARTITION BY Species) AS species_abundance
FROM (SELECT DISTINCT Species, mag_id, bin_score, genome_size, relative_abundance
      FROM ({MAG_TABLE_SQL}) WHERE Species <> '')
QUALIFY rank() OVER (PARTITION BY Species ORDER BY bin_score DESC, genome_size DESC, mag_id) = 1
"""

TAXON_TOTALS_SQL = f"""
SELECT rank_depth::INT AS rank_depth, lineage, count(*) AS genomes,
       avg(genome_size) AS mean_genome_size, avg(bin_score) AS mean_bin_score,
       sum(relative_abundance) AS total_abundance
FROM (
    SELECT DISTINCT rank_depth, mag_id, genome_size, bin_score, relative_abundance,
           coalesce(array_to_string([{RANK_LIST}][:rank_depth], ';'), '') AS lineage
    FROM (SELECT *, unnest(range(8)) AS rank_depth FROM ({MAG_TABLE_SQL}))
)
GROUP BY 1, 2
"""

EXPLAINED_READS_SQL = f"""
WITH binned AS ({CONTIG_BIN_MAP_SQL}),
finished AS (SELECT contig FROM binned SEMI JOIN ({MAG_TABLE_SQL}) USING (mag_id))
SELECT *, binned_reads / nullif(mapped_reads, 0) AS binned_fraction,
       catalog_reads / nullif(mapped_reads, 0) AS catalog_fraction
FROM (
    SELECT sample_id, coalesce(sum(numreads), 0) AS mapped_reads,
           coalesce(sum(numreads) FILTER (rname IN (SELECT contig FROM binned)), 0) AS binned_reads,
           coalesce(sum(numreads) FILTER (rname IN (FROM finished)), 0) AS catalog_reads
    FROM ({TYPED_COVERAGE_SQL})
    WHERE sample_id IS NOT NULL
    GROUP BY 1
)
"""

_BIN_SOURCES_SQL = """
SELECT mag_id,
       (SELECT count(DISTINCT contig) FROM contig_bins WHERE bin = mag_id) AS contigs,
       (SELECT count(DISTINCT contig) FROM contig_bins ANTI JOIN contig_coverage ON rname = contig
        WHERE bin = mag_id) AS uncovered_contigs,
       (SELECT count(DISTINCT line_id) FROM bin_summaries WHERE bin = mag_id) AS summary_lines,
       (SELECT count(DISTINCT line_id) FROM genome_taxonomy WHERE user_genome = mag_id)
           AS taxonomy_lines
FROM (SELECT bin AS mag_id FROM contig_bins UNION SELECT bin FROM bin_summaries
      UNION SELECT user_genome FROM genome_taxonomy)
WHERE mag_id IS NOT NULL
"""
SOURCE_GAPS_SQL = f"""
SELECT * FROM ({_BIN_SOURCES_SQL})
WHERE contigs = 0 OR summary_lines = 0 OR taxonomy_lines = 0 OR uncovered_contigs > 0
"""

STUDY_PROGRESS_SQL = f"""
WITH present AS (SELECT file_name FROM read_files WHERE size_bytes > 0),
binned AS (SELECT sample_id, bin FROM contig_bins WHERE contig IS NOT NULL AND bin IS NOT NULL),
finished AS (SELECT sample_id FROM binned SEMI JOIN ({MAG_TABLE_SQL}) ON bin = mag_id)
SELECT {STUDY_OR_UNKNOWN} AS study_id, count(*) AS samples,
       count(*) FILTER (run_accession || '_1.fastq' IN (FROM present)
                        AND run_accession || '_2.fastq' IN (FROM present)
                        OR run_accession || '.fastq' IN (FROM present)) AS with_reads,
       count(*) FILTER (sample_id IN (SELECT sample_id FROM contig_coverage)) AS with_coverage,
       count(*) FILTER (sample_id IN (SELECT sample_id FROM binned)) AS with_bins,
       count(*) FILTER (sample_id IN (FROM finished)) AS with_mags
FROM sample_registry
GROUP BY 1
"""

"""Check that each predefined query with a SQL equivalent returns the same rows as that SQL."""

import pytest

from binatlas.plans import (
    bins,
    bins_sql,
    catalog,
    catalog_sql,
    community,
    community_sql,
    coverage,
    coverage_sql,
    delivery,
    delivery_sql,
    metrics,
    metrics_sql,
    read_sets,
    read_sets_sql,
    taxonomy,
    taxonomy_sql,
)
from tests.helpers import assert_matches_sql

CASES = [
    (delivery.stage_lines, delivery_sql.COVERAGE_LINES_SQL),
    (delivery.stage_paths, delivery_sql.EXPECTED_FILES_SQL),
    (delivery.contig2bin_scan, delivery_sql.DELIVERED_ASSIGNMENTS_SQL),
    (delivery.bin_summary_scan, delivery_sql.DELIVERED_SUMMARIES_SQL),
    (delivery.all_coverage, delivery_sql.ALL_COVERAGE_SQL),
    (delivery.manifest_validation, delivery_sql.MANIFEST_PROBLEMS_SQL),
    (delivery.sample_completeness, delivery_sql.SAMPLE_COMPLETENESS_SQL),
    (delivery.header_drift_report, delivery_sql.HEADER_VARIANTS_SQL),
    (delivery.unlisted_files, delivery_sql.UNLISTED_FILES_SQL),
    (catalog.mag_table, catalog_sql.MAG_TABLE_SQL),
    (catalog.mag_table_pooled, catalog_sql.POOLED_MAG_TABLE_SQL),
    (catalog.annotated_genomes, catalog_sql.ANNOTATED_GENOMES_SQL),
    (catalog.unfiltered_mag_table, catalog_sql.UNFILTERED_MAG_TABLE_SQL),
    (catalog.complete_mags, catalog_sql.MAG_TABLE_SQL),
    (catalog.ordered_mag_table, catalog_sql.MAG_TABLE_SQL),
    (catalog.mag_preview, catalog_sql.MAG_PREVIEW_SQL),
    (catalog.rejection_report, catalog_sql.REJECTION_REPORT_SQL),
    (catalog.rejected_mags, catalog_sql.REJECTED_MAGS_SQL),
    (catalog.mag_table_as_tsv, catalog_sql.MAG_TABLE_SQL),
    (catalog.mag_table_as_parquet, catalog_sql.MAG_TABLE_SQL),
    (catalog.study_catalog_export, catalog_sql.STUDY_CATALOG_SQL),
    (catalog.catalog_changes, catalog_sql.CATALOG_CHANGES_SQL),
    (catalog.species_representatives, catalog_sql.SPECIES_REPRESENTATIVES_SQL),
    (catalog.catalog_taxon_totals, catalog_sql.TAXON_TOTALS_SQL),
    (catalog.binned_read_fraction, catalog_sql.EXPLAINED_READS_SQL),
    (catalog.bin_source_gaps, catalog_sql.SOURCE_GAPS_SQL),
    (catalog.study_progress, catalog_sql.STUDY_PROGRESS_SQL),
    (metrics.contig_bin_map, metrics_sql.CONTIG_BIN_MAP_SQL),
    (metrics.coverage_bin_join, metrics_sql.BINNED_COVERAGE_SQL),
    (metrics.contig_length, metrics_sql.CONTIG_LENGTH_SQL),
    (metrics.genome_size, metrics_sql.GENOME_SIZE_SQL),
    (metrics.reads_per_bin, metrics_sql.READS_PER_BIN_SQL),
    (metrics.reads_total, metrics_sql.READS_TOTAL_SQL),
    (metrics.sample_totals_join, metrics_sql.READS_WITH_TOTALS_SQL),
    (metrics.abundance_per_sample, metrics_sql.ABUNDANCE_PER_SAMPLE_SQL),
    (metrics.abundance_summed, metrics_sql.ABUNDANCE_SUMMED_SQL),
    (metrics.abundance_pooled, metrics_sql.ABUNDANCE_POOLED_SQL),
    (metrics.length_normalized_abundance, metrics_sql.LENGTH_NORMALIZED_SQL),
    (metrics.incremental_bin_metrics, metrics_sql.BIN_METRICS_SQL),
    (coverage.number_parsing, coverage_sql.NUMBER_PARSING_SQL),
    (coverage.coverage_validation, coverage_sql.COVERAGE_VALIDATION_SQL),
    (coverage.coverage_latest_upsert, coverage_sql.LATEST_COVERAGE_SQL),
    (bins.summary_numbers, bins_sql.SUMMARY_NUMBERS_SQL),
    (bins.scored_assignments, bins_sql.SCORED_ASSIGNMENTS_SQL),
    (bins.first_bin_score, bins_sql.FIRST_BIN_SCORE_SQL),
    (bins.mag_quality_tiers, bins_sql.QUALITY_TIERS_SQL),
    (bins.contig_name_collisions, bins_sql.NAME_COLLISIONS_SQL),
    (bins.bin_assembly_stats, bins_sql.ASSEMBLY_STATS_SQL),
    (bins.bin_depth_breadth, bins_sql.DEPTH_BREADTH_SQL),
    (bins.contig_depth_outliers, bins_sql.DEPTH_OUTLIERS_SQL),
    (bins.unassigned_contig_candidates, bins_sql.RECRUITED_CONTIGS_SQL),
    (bins.bin_overlap_components, bins_sql.OVERLAP_COMPONENTS_SQL),
    (bins.shared_read_reassignment, bins_sql.REASSIGNED_READS_SQL),
    (taxonomy.lineage_ranks, taxonomy_sql.LINEAGE_RANKS_SQL),
    (taxonomy.gtdb_annotations, taxonomy_sql.ANNOTATIONS_SQL),
    (taxonomy.current_taxonomy, taxonomy_sql.CURRENT_TAXONOMY_SQL),
    (taxonomy.taxonomy_history, taxonomy_sql.TAXONOMY_HISTORY_SQL),
    (taxonomy.lineage_conflicts, taxonomy_sql.LINEAGE_CONFLICTS_SQL),
    (taxonomy.taxonomic_novelty, taxonomy_sql.TAXONOMIC_NOVELTY_SQL),
    (taxonomy.related_reference_hits, taxonomy_sql.REFERENCE_HITS_SQL),
    (taxonomy.ani_species_clusters, taxonomy_sql.SPECIES_CLUSTERS_SQL),
    (read_sets.accession_list, read_sets_sql.ACCESSION_LIST_SQL),
    (read_sets.accession_limit, read_sets_sql.TRIAL_AUDIT_SQL),
    (read_sets.accession_report, read_sets_sql.ACCESSION_REPORT_SQL),
    (read_sets.fetch_retry_list, read_sets_sql.RETRY_LIST_SQL),
    (read_sets.unclaimed_read_files, read_sets_sql.UNCLAIMED_FILES_SQL),
    (community.taxon_abundance_profile, community_sql.TAXON_PROFILE_SQL),
    (community.phylum_abundance_matrix, community_sql.PHYLUM_MATRIX_SQL),
    (community.top_mags_per_sample, community_sql.TOP_GENOMES_SQL),
    (community.alpha_diversity, community_sql.ALPHA_DIVERSITY_SQL),
    (community.bray_curtis_distances, community_sql.BRAY_CURTIS_SQL),
    (community.core_genera, community_sql.CORE_GENERA_SQL),
    (community.genus_cooccurrence, community_sql.GENUS_COOCCURRENCE_SQL),
    (community.community_turnover, community_sql.COMMUNITY_TURNOVER_SQL),
    (community.species_accumulation, community_sql.SPECIES_ACCUMULATION_SQL),
]


@pytest.mark.parametrize(
    "query, sql", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert assert_matches_sql(query(spark, data_dir), sql, data_dir) > 0

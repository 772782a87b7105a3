"""DuckDB SQL equivalents of the queries in `binatlas.plans.community`."""

from binatlas.functions.lineage import RANKS
from binatlas.plans.metrics_sql import ABUNDANCE_PER_SAMPLE_SQL, READS_PER_BIN_SQL
from binatlas.plans.taxonomy_sql import CURRENT_TAXONOMY_SQL, RANK_LIST

TAXON_PROFILE_SQL = f"""
SELECT sample_id, taxon_rank, coalesce(name, '') AS taxon, count(*) AS genomes,
       sum(reads_in_bin) AS taxon_reads,
       taxon_reads / sum(taxon_reads) OVER (PARTITION BY sample_id, taxon_rank) AS share
FROM (
    SELECT sample_id, reads_in_bin, unnest({list(RANKS)}) AS taxon_rank,
           unnest([{RANK_LIST}]) AS name
    FROM ({READS_PER_BIN_SQL}) LEFT JOIN ({CURRENT_TAXONOMY_SQL}) USING (mag_id)
    WHERE reads_in_bin > 0
)
GROUP BY 1, 2, 3
"""


def _build_profile_sql(rank: str) -> str:
    return f"SELECT sample_id, taxon, share FROM ({TAXON_PROFILE_SQL}) WHERE taxon_rank = '{rank}'"


PHYLUM_MATRIX_SQL = f"""
WITH phyla AS MATERIALIZED ({_build_profile_sql("Phylum")})
SELECT sample_id, 'p__' || taxon AS column_name, coalesce(share, 0) AS share
FROM (SELECT sample_id, unnest((SELECT list(DISTINCT taxon) FROM phyla)) AS taxon
      FROM (SELECT DISTINCT sample_id FROM phyla))
LEFT JOIN phyla USING (sample_id, taxon)
"""

TOP_GENOMES_SQL = f"""
SELECT sample_id,
       row_number() OVER (PARTITION BY sample_id ORDER BY reads_in_bin DESC, mag_id)::INT AS place,
       mag_id, reads_in_bin, relative_abundance, Genus, Species
FROM ({ABUNDANCE_PER_SAMPLE_SQL}) LEFT JOIN ({CURRENT_TAXONOMY_SQL}) USING (mag_id)
WHERE reads_in_bin > 0
QUALIFY place <= 5
"""

ALPHA_DIVERSITY_SQL = f"""
SELECT sample_id, count(*) AS richness, 0 - sum(p * ln(p)) AS shannon, 1 - sum(p * p) AS simpson,
       shannon / nullif(ln(richness), 0) AS evenness, max(p) AS dominance
FROM (SELECT sample_id, reads_in_bin / sum(reads_in_bin) OVER (PARTITION BY sample_id) AS p
      FROM ({READS_PER_BIN_SQL}) WHERE reads_in_bin > 0)
GROUP BY 1
"""

BRAY_CURTIS_SQL = f"""
WITH samples AS MATERIALIZED (
    SELECT sample_id, study_id, map(list(taxon), list(share)) AS shares, list(taxon) AS taxa
    FROM ({_build_profile_sql("Genus")}) JOIN sample_registry USING (sample_id)
    GROUP BY 1, 2
)
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, study_id,
       list_sum([abs(coalesce(a.shares[t], 0) - coalesce(b.shares[t], 0))
                 FOR t IN list_distinct(a.taxa || b.taxa)]) / 2 AS distance,
       len([t FOR t IN list_intersect(a.taxa, b.taxa) IF t <> '']) AS shared_genera
FROM samples a JOIN samples b USING (study_id)
WHERE a.sample_id < b.sample_id
"""

CORE_GENERA_SQL = f"""
SELECT biome, taxon AS genus, count(*) AS samples_present, count(DISTINCT study_id) AS studies,
       count(*) / samples AS prevalence, sum(share) / samples AS mean_share,
       2 * count(*) >= samples AS is_core
FROM (SELECT *, count(DISTINCT sample_id) OVER (PARTITION BY biome) AS samples
      FROM ({_build_profile_sql("Genus")}) JOIN sample_registry USING (sample_id))
WHERE biome IS NOT NULL AND taxon <> ''
GROUP BY biome, taxon, samples
"""

GENUS_COOCCURRENCE_SQL = f"""
WITH genera AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY taxon) AS holders, count(DISTINCT sample_id) OVER () AS n
    FROM ({_build_profile_sql("Genus")})
)
SELECT a.taxon AS genus_a, b.taxon AS genus_b, a.holders AS samples_a, b.holders AS samples_b,
       count(*) AS samples_both, count(*) / (samples_a + samples_b - count(*)) AS jaccard,
       count(*) * max(a.n) / (samples_a * samples_b) AS lift
FROM genera a JOIN genera b USING (sample_id)
WHERE '' < a.taxon AND a.taxon < b.taxon
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 5
"""

COMMUNITY_TURNOVER_SQL = f"""
WITH species AS MATERIALIZED ({_build_profile_sql("Species")}), steps AS (
    SELECT sample_id, subject_id, lag(sample_id) OVER visits AS previous_sample,
           (collected_on - lag(collected_on) OVER visits)::INT AS days_between
    FROM sample_registry SEMI JOIN species USING (sample_id)
    WHERE subject_id IS NOT NULL AND collected_on IS NOT NULL
    WINDOW visits AS (PARTITION BY subject_id ORDER BY collected_on, sample_id)
    QUALIFY previous_sample IS NOT NULL
), sightings AS (
    SELECT steps.*, taxon, bool_or(s.sample_id = steps.sample_id) AS is_present,
           bool_or(s.sample_id = previous_sample) AS was_present
    FROM steps JOIN species s ON s.sample_id IN (steps.sample_id, previous_sample)
    GROUP BY ALL
)
SELECT sample_id, subject_id, previous_sample, days_between,
       count(*) FILTER (taxon <> '' AND NOT was_present) AS gained,
       count(*) FILTER (taxon <> '' AND NOT is_present) AS lost,
       count(*) FILTER (taxon <> '' AND is_present AND was_present) AS retained
FROM sightings
GROUP BY ALL
"""

SPECIES_ACCUMULATION_SQL = f"""
WITH dated AS (
    SELECT biome, date_trunc('month', collected_on)::DATE AS month_start, sample_id,
           nullif(taxon, '') AS name
    FROM ({_build_profile_sql("Species")}) JOIN sample_registry USING (sample_id)
    WHERE biome IS NOT NULL AND collected_on IS NOT NULL
), months AS (
    SELECT biome, month_start, count(DISTINCT sample_id) AS samples,
           count(DISTINCT name) AS species_seen,
           count(DISTINCT name) FILTER (month_start = first_month) AS new_species
    FROM (SELECT *, min(month_start) OVER (PARTITION BY biome, name) AS first_month FROM dated)
    GROUP BY 1, 2
)
SELECT *, (sum(samples) OVER so_far)::BIGINT AS total_samples,
       (sum(new_species) OVER so_far)::BIGINT AS total_species
FROM months
WINDOW so_far AS (PARTITION BY biome ORDER BY month_start)
"""

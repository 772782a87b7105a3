"""DuckDB SQL equivalents of the queries in `binatlas.plans.bins`."""

from binatlas.plans.coverage_sql import LATEST_COVERAGE_SQL, number
from binatlas.plans.metrics_sql import CONTIG_BIN_MAP_SQL, CONTIG_LENGTH_SQL
from binatlas.plans.taxonomy_sql import build_connected_components_sql

STUDY_OR_UNKNOWN = "coalesce(nullif(study_id, ''), 'unknown')"
MEMBERSHIPS_SQL = f"SELECT DISTINCT * FROM ({CONTIG_BIN_MAP_SQL})"

SUMMARY_NUMBERS_SQL = f"""
SELECT line_id, bin, {number("bin_score")} AS bin_score,
       {number("scg_completeness")} AS scg_completeness,
       {number("scg_redundancy")} AS scg_redundancy
FROM bin_summaries
"""

SCORED_ASSIGNMENTS_SQL = """
SELECT coalesce(a.sample_id, s.sample_id) AS sample_id, contig, coalesce(a.bin, s.bin) AS bin,
       bin_set, bin_score
FROM contig_bins a FULL JOIN bin_summaries s
  ON a.sample_id IS NOT DISTINCT FROM s.sample_id AND a.bin IS NOT DISTINCT FROM s.bin
"""

FIRST_BIN_SCORE_SQL = f"""
SELECT bin AS mag_id, line_id, sample_id, {number("s.bin_score")} AS bin_score,
       {number("scg_completeness")} AS completeness, {number("scg_redundancy")} AS redundancy,
       count(DISTINCT {number("s.bin_score")}) OVER (PARTITION BY bin) AS distinct_scores
FROM bin_summaries s
WHERE bin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bin ORDER BY line_id) = 1
"""

QUALITY_TIERS_SQL = f"""
SELECT study_id, tier, count(*) AS bins,
       count(*) / sum(count(*)) OVER (PARTITION BY study_id) AS study_share,
       avg(bin_score) AS mean_score
FROM (
    SELECT {STUDY_OR_UNKNOWN} AS study_id, bin_score, CASE
        WHEN completeness IS NULL OR redundancy IS NULL THEN 'unrated'
        WHEN completeness > 90 AND redundancy < 5 THEN 'high'
        WHEN completeness >= 50 AND redundancy < 10 THEN 'medium'
        ELSE 'low' END AS tier
    FROM ({FIRST_BIN_SCORE_SQL}) LEFT JOIN sample_registry USING (sample_id)
)
GROUP BY 1, 2
"""

NAME_COLLISIONS_SQL = """
SELECT contig, count(*) AS assignments, count(DISTINCT bin) AS bins,
       count(DISTINCT sample_id) AS samples, min(bin) AS first_bin, max(bin) AS last_bin,
       CASE WHEN samples > 1 THEN 'name_reused' WHEN bins > 1 THEN 'several_bins'
            ELSE 'repeated_line' END AS cause
FROM contig_bins
WHERE contig IS NOT NULL AND bin IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
"""

ASSEMBLY_STATS_SQL = f"""
SELECT mag_id, count(*) AS contigs, TRY_CAST(sum(bases) AS BIGINT) AS total_length,
       TRY_CAST(max(bases) AS BIGINT) AS longest,
       TRY_CAST(max(bases) FILTER (reached) AS BIGINT) AS n50, min(place) FILTER (reached) AS l50
FROM (
    SELECT *, row_number() OVER downward AS place,
           2 * sum(bases) OVER downward >= sum(bases) OVER (PARTITION BY mag_id) AS reached
    FROM (SELECT mag_id, contig, trunc(length) AS bases FROM ({CONTIG_LENGTH_SQL}))
    WHERE bases > 0
    WINDOW downward AS (PARTITION BY mag_id ORDER BY bases DESC, contig)
)
GROUP BY 1
"""

BINNED_DEPTHS_SQL = f"""
SELECT * FROM ({LATEST_COVERAGE_SQL}) JOIN ({MEMBERSHIPS_SQL}) ON rname = contig
WHERE endpos > 0 AND covbases >= 0 AND meandepth >= 0
"""

DEPTH_BREADTH_SQL = f"""
SELECT sample_id, mag_id, count(*) AS contigs, sum(meandepth * endpos) / sum(endpos) AS mean_depth,
       list_sort(list(meandepth))[(count(*) + 1) // 2] AS median_depth,
       sum(covbases) / sum(endpos) AS breadth
FROM ({BINNED_DEPTHS_SQL})
GROUP BY 1, 2
"""

DEPTH_OUTLIERS_SQL = f"""
SELECT mag_id, contig, count(*) AS samples_judged,
       count(*) FILTER (meandepth > 2 * median_depth OR meandepth < median_depth / 2) AS samples_off
FROM ({BINNED_DEPTHS_SQL}) JOIN ({DEPTH_BREADTH_SQL}) USING (sample_id, mag_id)
WHERE contigs >= 3 AND median_depth >= 1
GROUP BY 1, 2
HAVING samples_judged >= 3 AND 2 * samples_off > samples_judged
"""

RECRUITED_CONTIGS_SQL = f"""
SELECT rname AS contig, mag_id, count(*) AS shared_samples,
       corr(ln(1 + meandepth), ln(1 + median_depth)) AS correlation
FROM ({LATEST_COVERAGE_SQL}) JOIN ({DEPTH_BREADTH_SQL}) USING (sample_id)
WHERE meandepth >= 0 AND rname NOT IN (SELECT contig FROM ({CONTIG_BIN_MAP_SQL}))
GROUP BY 1, 2
HAVING shared_samples >= 5 AND correlation >= 0.95
   AND min(meandepth) < max(meandepth) AND min(median_depth) < max(median_depth)
"""

OVERLAP_COMPONENTS_SQL = build_connected_components_sql(
    f"SELECT mag_id, contig FROM ({CONTIG_BIN_MAP_SQL})",
    "mag_id, component_id, component_bins, component_contigs",
)

_REASSIGNMENT_STEPS = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
        SELECT sample_id, mag_id, sum(part) AS reads
        FROM (
            SELECT *, numreads * reads / sum(reads) OVER (PARTITION BY sample_id, contig) AS part
            FROM claims JOIN step_{step} USING (sample_id, mag_id)
        )
        GROUP BY 1, 2
    )""" for step in range(20))
REASSIGNED_READS_SQL = f"""
WITH claims AS MATERIALIZED (
    SELECT sample_id, contig, mag_id, numreads,
           count(*) OVER (PARTITION BY sample_id, contig) AS bins
    FROM ({LATEST_COVERAGE_SQL}) JOIN ({MEMBERSHIPS_SQL}) ON rname = contig
    WHERE numreads > 0
), step_0 AS MATERIALIZED (
    SELECT sample_id, mag_id, sum(numreads / bins) AS reads,
           coalesce(sum(numreads) FILTER (bins = 1), 0) AS unique_reads
    FROM claims
    GROUP BY 1, 2
), {_REASSIGNMENT_STEPS}
SELECT sample_id, mag_id, unique_reads, step_20.reads AS assigned_reads,
       step_20.reads / sum(step_20.reads) OVER (PARTITION BY sample_id) AS relative_abundance
FROM step_0 JOIN step_20 USING (sample_id, mag_id)
"""

"""DuckDB SQL equivalents of the queries in `binatlas.plans.taxonomy`."""

from itertools import pairwise

from binatlas.functions.lineage import RANK_PREFIXES, RANKS
from binatlas.plans.coverage_sql import number, trim_sql

RANK_LIST = ", ".join(f'"{rank}"' for rank in RANKS)
_RANK_EXPRS = ", ".join(
    f"list_filter(split(classification, ';'), lambda t: t[:3] = '{prefix}')[-1][4:] AS \"{rank}\""
    for rank, prefix in RANK_PREFIXES.items()
)
_ANNOTATION_EXPRS = f"""
{_RANK_EXPRS}, closest_genome_reference AS closest_reference_genome_id,
{number("closest_genome_ani")} AS closest_reference_genome_ani
"""


def build_connected_components_sql(memberships_sql: str, output_cols: str) -> str:
    """Build SQL for the connected components of `(node, item)` rows, linking nodes by shared item.

    `output_cols` names the four result columns: node, component ID, node count and item count.
    """
    return f"""
    WITH RECURSIVE holds AS MATERIALIZED (SELECT DISTINCT * FROM ({memberships_sql}) t(node, item)),
    links AS MATERIALIZED (
        SELECT DISTINCT a.node, b.node AS other FROM holds a JOIN holds b USING (item)
    ),
    reach(origin, node) AS (
        SELECT node, node FROM holds UNION SELECT origin, other FROM reach JOIN links USING (node)
    ),
    labels AS (SELECT node, min(origin) AS label FROM reach GROUP BY 1),
    sizes AS (
        SELECT label, count(DISTINCT node) AS nodes, count(DISTINCT item) AS items
        FROM labels JOIN holds USING (node)
        GROUP BY 1
    )
    SELECT *
    FROM (SELECT node, label, nodes, items FROM labels JOIN sizes USING (label)) t({output_cols})
    """


LINEAGE_RANKS_SQL = (
    f"SELECT line_id, classification, {_RANK_EXPRS} FROM genome_taxonomy"
)

ANNOTATIONS_SQL = (
    f"SELECT line_id, user_genome AS mag_id, {_ANNOTATION_EXPRS} FROM genome_taxonomy"
)

LATEST_CLASSIFICATION_SQL = """
SELECT * FROM genome_taxonomy
WHERE user_genome IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_genome ORDER BY written_at DESC, line_id DESC) = 1
"""

CURRENT_TAXONOMY_SQL = f"""
SELECT user_genome AS mag_id, line_id, {_ANNOTATION_EXPRS} FROM ({LATEST_CLASSIFICATION_SQL})
"""

TAXONOMY_HISTORY_SQL = """
WITH marked AS (
    SELECT *, row_number() OVER calls = 1
              OR lag(classification) OVER calls IS DISTINCT FROM classification AS is_start
    FROM (SELECT DISTINCT * FROM genome_taxonomy WHERE user_genome IS NOT NULL)
    WINDOW calls AS (PARTITION BY user_genome ORDER BY written_at, line_id)
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY user_genome ORDER BY written_at, line_id) AS n
    FROM marked
), versions AS (
    SELECT user_genome AS mag_id, n::INT AS version_no, classification,
           min(written_at) AT TIME ZONE 'UTC' AS valid_from, count(*) AS calls
    FROM numbered
    GROUP BY 1, 2, 3
)
SELECT mag_id, version_no, classification, valid_from,
       lead(valid_from) OVER (PARTITION BY mag_id ORDER BY version_no) AS valid_to, calls
FROM versions
"""

_PARENT_LINKS_SQL = " UNION ALL ".join(
    f"""SELECT '{rank}' AS taxon_rank, "{rank}" AS taxon, "{parent}" AS parent_taxon FROM genomes"""
    for parent, rank in pairwise(RANKS)
)
LINEAGE_CONFLICTS_SQL = f"""
WITH genomes AS ({CURRENT_TAXONOMY_SQL})
SELECT taxon_rank, taxon, parent_taxon, count(*) AS genomes,
       row_number() OVER (PARTITION BY taxon_rank, taxon ORDER BY count(*) DESC, parent_taxon) = 1
           AS is_majority
FROM ({_PARENT_LINKS_SQL})
WHERE taxon <> '' AND parent_taxon <> ''
GROUP BY 1, 2, 3
QUALIFY count(*) OVER (PARTITION BY taxon_rank, taxon) > 1
"""

_FIRST_UNNAMED_RANK_CASES = " ".join(
    f"""WHEN coalesce("{rank}", '') = '' THEN '{rank}'""" for rank in RANKS
)
TAXONOMIC_NOVELTY_SQL = f"""
SELECT phylum, novel_rank, count(*) AS genomes,
       count(*) / sum(count(*)) OVER (PARTITION BY phylum) AS phylum_share,
       count(*) FILTER (ani < 95) AS below_species_ani, avg(ani) AS mean_ani
FROM (
    SELECT coalesce("Phylum", '') AS phylum, CASE {_FIRST_UNNAMED_RANK_CASES} ELSE 'none' END AS novel_rank,
           closest_reference_genome_ani AS ani
    FROM ({CURRENT_TAXONOMY_SQL})
)
GROUP BY 1, 2
"""

REFERENCE_HITS_SQL = f"""
WITH newest AS ({LATEST_CLASSIFICATION_SQL}), entries AS (
    SELECT user_genome, split(unnest(split(other_related_references, ';')), ',') AS parts
    FROM newest
), offers AS (
    SELECT user_genome, parts[1] AS id, parts[4] AS ani FROM entries WHERE len(parts) = 5
    UNION ALL
    SELECT user_genome, closest_genome_reference, closest_genome_ani FROM newest
), hits AS (
    SELECT user_genome AS mag_id, {trim_sql("id")} AS reference_id, max({number("ani")}) AS ani
    FROM offers
    GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY mag_id ORDER BY ani DESC, reference_id)::INT AS hit_rank
FROM hits
WHERE reference_id <> '' AND ani IS NOT NULL
"""

SPECIES_CLUSTERS_SQL = build_connected_components_sql(
    f"""
    SELECT user_genome, reference_id
    FROM genome_taxonomy LEFT JOIN ({REFERENCE_HITS_SQL}) ON user_genome = mag_id AND ani >= 95
    WHERE user_genome IS NOT NULL
    """,
    "mag_id, cluster_id, cluster_genomes, cluster_references",
)

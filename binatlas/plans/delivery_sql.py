"""DuckDB SQL equivalents of the queries in `binatlas.plans.delivery`."""

from collections.abc import Sequence

from binatlas.functions.tsv import MISSING_VALUE_TOKENS
from binatlas.sources.manifest import CONTIG2BIN, COVERAGE, SUMMARY

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"(?:[^"\t\n][^\t\n]*)?|[^"\t\n][^\t\n]*|)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*"
_QUOTED_FIELD_PATTERN = r'(?s)^"((?:[^"]|"")*)"(.*)'

COVERAGE_LINES_SQL = "SELECT * FROM sample_manifest WHERE stage = 'COVERAGE'"


def with_resolved_paths(files_sql: str) -> str:
    """Build SQL that normalizes `file_path` in `files_sql`, resolving `.` and `..` segments."""
    return f"""
    SELECT * EXCLUDE (names, depths) REPLACE (regexp_extract(file_path, '^/') || array_to_string([
        name FOR name, i IN names
        IF if(name = '..', file_path[1] <> '/' AND depths[i] < least(list_min(depths[:i - 1]), 0),
              depths[i] = list_min(depths[i:]))], '/') AS file_path)
    FROM (SELECT *, [list_sum([if(n = '..', -1, 1) FOR n IN names[:i]]) FOR name, i IN names] depths
          FROM (SELECT *, [n FOR n IN split(file_path, '/') IF n NOT IN ('', '.')] AS names
                FROM ({files_sql})))
    """


EXPECTED_FILES_SQL = with_resolved_paths("""
SELECT line_no AS manifest_line, sample_id, kind,
       rtrim(nullif(folder, ''), '/') || '/'
       || if(kind = 'taxonomy', '', nullif(sample_id, '')) || ending AS file_path
FROM sample_manifest JOIN (
    VALUES ('BINNING', 'contig2bin', '_DASTool_contig2bin.tsv'),
           ('BINNING', 'summary', '_DASTool_summary.tsv'),
           ('COVERAGE', 'coverage', '_coverage.tsv'),
           ('GTDBTK', 'taxonomy', 'gtdbtk.bac120.summary.tsv')
) kinds(stage, kind, ending) USING (stage)
""")

PARSED_FILES_SQL = rf"""
SELECT file_path, regexp_full_match(body, '(?:{_RECORD_PATTERN}\n)*') AS quotes_close,
       [[if(f[1] = '"', replace(regexp_extract(f, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                        || regexp_extract(f, '{_QUOTED_FIELD_PATTERN}', 2), f)
         FOR f IN regexp_extract_all(regexp_replace(r, '\r$', '') || chr(9), '({_FIELD_PATTERN})\t', 1)]
        FOR r IN regexp_extract_all(body, '({_RECORD_PATTERN})\n', 1)
        IF NOT regexp_full_match(r, ' *\r?')] AS records
FROM (SELECT file_path, regexp_replace(file_text, '^\x{{FEFF}}', '') || chr(10) AS body
      FROM stage_files)
"""


def build_file_validation_sql(expected_files_sql: str) -> str:
    """Build SQL that adds `header`, data `lines` and `status` to each expected file.

    `expected_files_sql` must return `kind` and `file_path` columns.
    """
    return f"""
    SELECT *, CASE
        WHEN file_path IS NULL THEN 'no_path'
        WHEN records IS NULL THEN 'missing'
        WHEN NOT quotes_close OR header IS NULL
             OR list_max([len(r) FOR r IN records]) > len(header) THEN 'unreadable'
        ELSE 'ok' END AS status
    FROM (
        SELECT *, if(kind = 'contig2bin', records, records[2:]) AS lines,
               CASE kind WHEN 'contig2bin' THEN ['contig', 'bin']
                         WHEN 'coverage' THEN [ltrim(name, '#') FOR name IN records[1]]
                         ELSE records[1] END AS header
        FROM ({expected_files_sql}) LEFT JOIN ({PARSED_FILES_SQL}) USING (file_path)
    )
    """


VALIDATED_FILES_SQL = build_file_validation_sql(EXPECTED_FILES_SQL)


def build_scan_sql(
    kind: str,
    columns: Sequence[str],
    metadata_cols: str = "manifest_line",
    files_sql: str = VALIDATED_FILES_SQL,
) -> str:
    """Build SQL selecting `metadata_cols` and `columns` per data row in valid files of `kind`."""
    null_tokens = ", ".join(f"'{token}'" for token in MISSING_VALUE_TOKENS)
    exprs = ", ".join(
        f"line[list_position(header, '{name}')] AS \"{name}\"" for name in columns
    )
    return f"""
    SELECT {metadata_cols}, {exprs}
    FROM (
        SELECT * EXCLUDE (records, lines), generate_subscripts(lines, 1) AS place,
               unnest([[if(f IN ({null_tokens}), NULL, f) FOR f IN r] FOR r IN lines]) AS line
        FROM ({files_sql})
        WHERE kind = '{kind}' AND status = 'ok' AND (kind <> 'summary' OR 'bin' IN header)
    )
    """


DELIVERED_ASSIGNMENTS_SQL = build_scan_sql("contig2bin", CONTIG2BIN.columns)

DELIVERED_SUMMARIES_SQL = build_scan_sql("summary", SUMMARY.columns)

DELIVERED_COVERAGE_SQL = build_scan_sql("coverage", COVERAGE.columns)

ALL_COVERAGE_SQL = f"""
SELECT * EXCLUDE (written_at) FROM contig_coverage UNION ALL BY NAME ({DELIVERED_COVERAGE_SQL})
"""

MANIFEST_PROBLEMS_SQL = """
WITH m AS (SELECT *, rtrim(nullif(folder, ''), '/') AS place FROM sample_manifest)
SELECT line_no, 'blank_study' AS problem FROM m WHERE coalesce(study_id, '') = ''
UNION SELECT line_no, 'blank_sample' FROM m WHERE coalesce(sample_id, '') = ''
UNION SELECT line_no, 'blank_folder' FROM m WHERE coalesce(folder, '') = ''
UNION SELECT line_no, 'unknown_stage' FROM m
      WHERE coalesce(stage, '') NOT IN ('BINNING', 'COVERAGE', 'GTDBTK', 'MAPSTATS')
UNION SELECT m.line_no, 'repeated' FROM m JOIN m earlier USING (sample_id, stage, place)
      WHERE earlier.line_no < m.line_no AND sample_id <> '' AND stage <> ''
UNION SELECT m.line_no, 'shared_folder' FROM m JOIN m earlier USING (stage, place)
      WHERE earlier.line_no < m.line_no AND stage = 'GTDBTK'
UNION SELECT m.line_no, 'two_studies' FROM m JOIN m other USING (sample_id)
      WHERE sample_id <> '' AND nullif(m.study_id, '') <> nullif(other.study_id, '')
"""

SAMPLE_COMPLETENESS_SQL = f"""
SELECT *, lacking = '' AS is_complete
FROM (
    SELECT sample_id, count(DISTINCT line_no) AS manifest_rows, concat_ws(',',
        if(bool_or(kind = 'contig2bin'), NULL, 'contig2bin'),
        if(bool_or(kind = 'summary'), NULL, 'summary'),
        if(bool_or(kind = 'coverage'), NULL, 'coverage'),
        if(bool_or(kind = 'taxonomy'), NULL, 'taxonomy')) AS lacking
    FROM sample_manifest
    LEFT JOIN (SELECT manifest_line, kind FROM ({VALIDATED_FILES_SQL}) WHERE status = 'ok')
           ON manifest_line = line_no
    WHERE sample_id <> ''
    GROUP BY 1
)
"""

HEADER_VARIANTS_SQL = f"""
SELECT kind, array_to_string(header, '|') AS header_text, count(*) AS files,
       sum(data_rows)::BIGINT AS data_rows, min(file_path) AS first_path,
       coalesce(array_to_string(arg_min([n FOR n IN needed IF n NOT IN header], file_path), ','),
                '') AS lacking
FROM (SELECT DISTINCT kind, file_path, header, len(lines) AS data_rows
      FROM ({VALIDATED_FILES_SQL}) WHERE status = 'ok')
JOIN (
    VALUES ('coverage', ['rname', 'endpos', 'numreads']), ('summary', ['bin', 'bin_score']),
           ('taxonomy',
            ['user_genome', 'classification', 'closest_genome_reference', 'closest_genome_ani'])
) kinds(kind, needed) USING (kind)
GROUP BY 1, 2
"""

MAPPING_STATISTICS_FILES_SQL = """
SELECT line_no AS manifest_line, sample_id,
       rtrim(folder, '/') || '/' || sample_id || '_mapstats.txt' AS file_path
FROM sample_manifest
WHERE stage = 'MAPSTATS' AND folder <> '' AND sample_id <> ''
"""

UNLISTED_FILES_SQL = f"""
SELECT file_path, CASE
    WHEN suffix(file_path, '_DASTool_contig2bin.tsv') THEN 'contig2bin'
    WHEN suffix(file_path, '_DASTool_summary.tsv') THEN 'summary'
    WHEN suffix(file_path, '_coverage.tsv') THEN 'coverage'
    WHEN suffix(file_path, '/gtdbtk.bac120.summary.tsv') THEN 'taxonomy'
    WHEN suffix(file_path, '_mapstats.txt') THEN 'mapstats'
    ELSE 'other' END AS kind, strlen(file_text) AS size_bytes
FROM stage_files
ANTI JOIN ({EXPECTED_FILES_SQL}) USING (file_path)
ANTI JOIN ({MAPPING_STATISTICS_FILES_SQL}) USING (file_path)
"""

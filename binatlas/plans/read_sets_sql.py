"""DuckDB SQL equivalents of the queries in `binatlas.plans.read_sets`."""

from binatlas.plans.coverage_sql import WHITESPACE_PATTERN

ACCESSION_LIST_SQL = f"""
SELECT line_no, regexp_replace(line_text, '{WHITESPACE_PATTERN}', '', 'g') AS accession
FROM accession_lines
WHERE accession <> '' AND accession[1] <> '#'
"""

READ_LAYOUT_SQL = f"""
WITH present AS (SELECT file_name FROM read_files WHERE size_bytes > 0)
SELECT line_no, accession, layout, if(layout = 'none', 'failed', 'success') AS status,
       stem || CASE layout WHEN 'paired' THEN '_1' WHEN 'single' THEN '' END || '.fastq.gz'
           AS target_1,
       if(layout = 'paired', stem || '_2.fastq.gz', NULL) AS target_2
FROM (
    SELECT *, 'output_directory/' || accession || '/' || accession AS stem, CASE
        WHEN accession || '_1.fastq' IN (FROM present) AND accession || '_2.fastq' IN (FROM present)
        THEN 'paired'
        WHEN accession || '.fastq' IN (FROM present) THEN 'single'
        ELSE 'none' END AS layout
    FROM ({ACCESSION_LIST_SQL})
)
"""

TRIAL_AUDIT_SQL = f"""
SELECT line_no, accession, layout, status FROM ({READ_LAYOUT_SQL}) ORDER BY line_no LIMIT 50
"""

ACCESSION_REPORT_SQL = f"""
SELECT status, count(line_no) OVER (PARTITION BY status ORDER BY line_no) AS list_position,
       accession, count(line_no) OVER (PARTITION BY status) AS status_count
FROM (VALUES ('success'), ('failed')) statuses(status) LEFT JOIN ({READ_LAYOUT_SQL}) USING (status)
"""

_CANDIDATE_FILES_SQL = f"""
SELECT *, accession || ending AS file_name
FROM (SELECT *, unnest(['_1.fastq', '_2.fastq', '.fastq']) AS ending FROM ({READ_LAYOUT_SQL}))
"""

RETRY_LIST_SQL = f"""
SELECT accession, min(line_no) AS first_line, count(DISTINCT line_no) AS times_listed,
       CASE WHEN count(size_bytes) = 0 THEN 'no_files' WHEN max(size_bytes) > 0 THEN 'lone_mate'
            ELSE 'empty_files' END AS reason
FROM ({_CANDIDATE_FILES_SQL}) LEFT JOIN read_files USING (file_name)
WHERE status = 'failed'
GROUP BY 1
"""

UNCLAIMED_FILES_SQL = f"""
SELECT file_name, max(f.size_bytes) AS size_bytes, CASE
    WHEN max(f.size_bytes) <= 0 THEN 'empty'
    WHEN bool_or(status = 'success') THEN 'superseded'
    WHEN bool_or(status = 'failed') THEN 'lone_mate'
    ELSE 'unlisted' END AS reason
FROM read_files f LEFT JOIN ({_CANDIDATE_FILES_SQL}) USING (file_name)
GROUP BY 1
HAVING bool_or(layout = if(ending = '.fastq', 'single', 'paired')) IS NOT TRUE
"""

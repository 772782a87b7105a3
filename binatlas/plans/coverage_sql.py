"""DuckDB SQL equivalents of the queries in `binatlas.plans.coverage`, plus shared expressions."""

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    cast_expr = f"TRY_CAST({trim_sql(expr)} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    is_decimal = f"regexp_full_match({trim_sql(expr)}, '{pattern}')"
    return f"if({is_decimal} AND isfinite({cast_expr}), {cast_expr}, NULL)"


NUMBER_PARSING_SQL = f"""
SELECT line_id, {number("endpos")} AS endpos, {number("numreads")} AS numreads,
       {number("covbases")} AS covbases, {number("meandepth")} AS meandepth
FROM contig_coverage
"""

TYPED_COVERAGE_SQL = f"""
SELECT sample_id, rname, line_id, {number("endpos")} AS endpos, {number("numreads")} AS numreads,
       {number("covbases")} AS covbases, {number("meandepth")} AS meandepth, written_at
FROM contig_coverage
"""

LATEST_COVERAGE_SQL = f"""
SELECT * REPLACE (written_at AT TIME ZONE 'UTC' AS written_at)
FROM ({TYPED_COVERAGE_SQL})
WHERE sample_id IS NOT NULL AND rname IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample_id, rname ORDER BY written_at DESC, line_id DESC) = 1
"""

COVERAGE_VALIDATION_SQL = f"""
SELECT coalesce(sample_id, '') AS sample_id, verdict, count(*) AS row_count
FROM (
    SELECT sample_id, CASE
        WHEN row_number() OVER (PARTITION BY line_id) > 1 THEN 'replayed'
        WHEN sample_id IS NULL THEN 'no_sample'
        WHEN rname IS NULL THEN 'no_contig'
        WHEN (endpos >= 1 AND endpos = floor(endpos)) IS NOT TRUE THEN 'bad_length'
        WHEN (numreads >= 0 AND numreads = floor(numreads)) IS NOT TRUE THEN 'bad_reads'
        WHEN covbases < 0 OR covbases > endpos THEN 'bad_covbases'
        ELSE 'valid' END AS verdict
    FROM ({TYPED_COVERAGE_SQL})
)
GROUP BY 1, 2
"""

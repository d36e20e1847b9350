"""Reference SQL (DuckDB dialect) for the feed jobs that need no JSON parsing."""

from manchete.plans.analytics_sql import fold

QUERY_VOLUME_BY_TERM_SQL = f"""
SELECT {fold("q")} AS norm_q, count(*) AS n_requests, count(DISTINCT run_id) AS n_runs
FROM search_requests GROUP BY 1"""

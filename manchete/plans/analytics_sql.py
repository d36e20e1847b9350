"""Reference SQL (DuckDB dialect) stating what the bronze and silver analytics return.

Each constant runs over the stored tables registered as views under their own
names (``news_bronze``, ``term_rules``).  The tests compare the Spark jobs with
these statements.
"""

from manchete.plans.layers_sql import LABELLED_CTE, SILVER_CTE

# Unicode white space as the jobs fold it (Java's Unicode \s): ASCII controls,
# separators, vertical tab and next line.
WS = r"[\s\p{Z}\x0B\x85]"


def fold(expr: str) -> str:
    """NFC, lowercase, trim white space, inner white-space runs made one space."""
    return (
        f"regexp_replace(regexp_replace(lower(nfc_normalize({expr})), '^{WS}+|{WS}+$', '', 'g'),"
        f" '{WS}+', ' ', 'g')"
    )


DUPLICATE_RATE_BY_SOURCE_SQL = """
WITH per AS (SELECT fonte, count(*) AS bronze_rows FROM news_bronze GROUP BY fonte),
keys AS (SELECT fonte, count(*) AS distinct_keys
         FROM (SELECT DISTINCT fonte, titulo, data_publicacao FROM news_bronze) GROUP BY fonte)
SELECT p.fonte, p.bronze_rows, k.distinct_keys,
       1 - k.distinct_keys::DOUBLE / p.bronze_rows AS repeat_share
FROM per p JOIN keys k ON p.fonte IS NOT DISTINCT FROM k.fonte"""

SYNDICATED_ARTICLES_SQL = """
SELECT titulo, data_publicacao, count(DISTINCT fonte) AS n_sources,
       min(id) AS first_id, arg_min_null(fonte, id) AS first_fonte
FROM news_bronze WHERE titulo IS NOT NULL AND data_publicacao IS NOT NULL
GROUP BY titulo, data_publicacao HAVING count(DISTINCT fonte) >= 2"""

EDITED_ARTICLES_SQL = """
SELECT titulo, data_publicacao,
       count(DISTINCT conteudo_completo) + max(CASE WHEN conteudo_completo IS NULL THEN 1 ELSE 0 END) AS n_versions,
       min(id) AS first_id, max(id) AS last_id
FROM news_bronze WHERE titulo IS NOT NULL AND data_publicacao IS NOT NULL
GROUP BY titulo, data_publicacao
HAVING count(DISTINCT conteudo_completo) + max(CASE WHEN conteudo_completo IS NULL THEN 1 ELSE 0 END) >= 2"""

TITLE_VARIANT_COLLISIONS_SQL = f"""WITH {SILVER_CTE}
SELECT {fold("titulo")} AS norm_title, data_publicacao, count(*) AS n_rows, min(id) AS min_id
FROM silver WHERE titulo IS NOT NULL AND data_publicacao IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""

DAILY_ARTICLES_BY_SOURCE_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(data_publicacao AS DATE) AS day, fonte, count(*) AS n
FROM silver WHERE data_publicacao IS NOT NULL GROUP BY 1, 2"""

TERM_COUNTS_BY_DAY_SQL = f"""WITH {SILVER_CTE}, {LABELLED_CTE}
SELECT CAST(data_publicacao AS DATE) AS day, termo, count(*) AS n
FROM labelled WHERE termo IS NOT NULL AND data_publicacao IS NOT NULL GROUP BY 1, 2"""

SOURCE_TERM_MATRIX_SQL = f"""WITH {SILVER_CTE}, {LABELLED_CTE}
SELECT fonte, termo, count(*) AS n FROM labelled WHERE termo IS NOT NULL GROUP BY 1, 2"""

TOP_SOURCES_PER_TERM_SQL = f"""WITH {SILVER_CTE}, {LABELLED_CTE},
counts AS (SELECT termo, fonte, count(*) AS n FROM labelled
           WHERE termo IS NOT NULL AND fonte IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT termo, CAST(row_number() OVER (PARTITION BY termo ORDER BY n DESC, fonte COLLATE "C") AS INTEGER) AS rank,
                  fonte, n FROM counts)
SELECT * FROM ranked WHERE rank <= 3"""

CONTENT_AVAILABILITY_BY_SOURCE_SQL = f"""WITH {SILVER_CTE}
SELECT fonte, count(*) AS n,
       sum(CASE WHEN conteudo_completo = 'Conteúdo não disponível' THEN 1 ELSE 0 END) AS n_default,
       sum(CASE WHEN conteudo_completo IS NULL THEN 1 ELSE 0 END) AS n_null,
       sum(CASE WHEN regexp_matches(conteudo_completo, '\\[\\+[0-9]+ chars\\]$') THEN 1 ELSE 0 END) AS n_truncated
FROM silver GROUP BY fonte"""

SOURCE_ACTIVITY_SPAN_SQL = """
SELECT fonte, min(run_id) AS first_run, max(run_id) AS last_run,
       count(DISTINCT run_id) AS runs, count(*) AS bronze_rows
FROM news_bronze GROUP BY fonte"""

PUBLISHER_NAME_VARIANTS_SQL = f"""
SELECT {fold("fonte")} AS norm, count(DISTINCT fonte) AS variants, count(*) AS rows
FROM news_bronze WHERE fonte IS NOT NULL GROUP BY 1 HAVING count(DISTINCT fonte) >= 2"""

INGEST_STATS_BY_RUN_SQL = """
WITH k AS (SELECT *, min(run_id) OVER (PARTITION BY titulo, data_publicacao) AS r0 FROM news_bronze),
firsts AS (SELECT r0 AS run_id, count(*) AS new_keys
           FROM (SELECT DISTINCT titulo, data_publicacao, r0 FROM k) GROUP BY r0)
SELECT k.run_id, count(*) AS bronze_rows, coalesce(any_value(f.new_keys), 0) AS new_keys,
       count_if(k.run_id > k.r0) AS repeat_rows
FROM k LEFT JOIN firsts f ON f.run_id = k.run_id GROUP BY k.run_id"""

NEW_ARTICLES_BY_RUN_AND_SOURCE_SQL = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY titulo, data_publicacao ORDER BY run_id, id) AS rn
                FROM news_bronze)
SELECT run_id, fonte, count(*) AS n FROM ranked WHERE rn = 1 GROUP BY 1, 2"""

# Null-safe silver: each key once, the smallest id of its first run, with that run.
FIRST_RUN_SILVER_CTE = """
first_run_silver AS (
  SELECT id, titulo, descricao, url, fonte, data_publicacao, conteudo_completo, run_id
  FROM (SELECT *, row_number() OVER (PARTITION BY titulo, data_publicacao ORDER BY run_id, id) AS rn
        FROM news_bronze)
  WHERE rn = 1
)"""

SILVER_INCREMENTAL_NULL_SAFE_SQL = f"WITH {FIRST_RUN_SILVER_CTE} SELECT * FROM first_run_silver"

ARTICLE_HISTORY_SQL = """WITH marked AS (
  SELECT titulo, data_publicacao, id, conteudo_completo,
         CASE WHEN row_number() OVER w = 1 OR conteudo_completo IS DISTINCT FROM lag(conteudo_completo) OVER w THEN 1 ELSE 0 END AS changed
  FROM news_bronze WHERE titulo IS NOT NULL AND data_publicacao IS NOT NULL
  WINDOW w AS (PARTITION BY titulo, data_publicacao ORDER BY id)
), numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY titulo, data_publicacao ORDER BY id) AS version FROM marked
), versions AS (
  SELECT titulo, data_publicacao, version, arg_min(struct_pack(body := conteudo_completo), id).body AS conteudo_completo,
         min(id) AS first_id, count(*) AS sightings
  FROM numbered GROUP BY titulo, data_publicacao, version
)
SELECT titulo, data_publicacao, version::INT AS version, conteudo_completo, first_id, sightings,
       lead(first_id) OVER (PARTITION BY titulo, data_publicacao ORDER BY version) AS replaced_by_id
FROM versions"""

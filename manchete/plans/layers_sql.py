"""Reference SQL (DuckDB dialect) stating what the layer jobs return.

Each constant runs over the stored tables registered as views under their own
names (``news_bronze``, ``term_rules``, …).  The tests compare the Spark jobs
with these statements.
"""

# Silver: the smallest-id bronze row per (titulo, data_publicacao), NULL equal to NULL.
SILVER_CTE = """
silver AS (
  SELECT id, titulo, descricao, url, fonte, data_publicacao, conteudo_completo
  FROM (SELECT *, row_number() OVER (PARTITION BY titulo, data_publicacao ORDER BY id) AS rn
        FROM news_bronze)
  WHERE rn = 1
)"""

# First matching term rule for every silver title (NULL when none matches).
LABELLED_CTE = """
labelled AS (
  SELECT s.*, (SELECT r.label FROM term_rules r
               WHERE s.titulo IS NOT NULL AND contains(lower(s.titulo), r.keyword)
               ORDER BY r.rule_order LIMIT 1) AS termo
  FROM silver s
)"""

REFINE_BRONZE_TO_SILVER_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

GOLD_COUNTS_BY_SOURCE_SQL = f"""WITH {SILVER_CTE},
counts AS (SELECT fonte, count(fonte) AS qtd FROM silver GROUP BY fonte)
SELECT fonte, qtd, CAST(row_number() OVER (ORDER BY qtd DESC, fonte ASC NULLS LAST) AS INTEGER) AS rank
FROM counts"""

GOLD_COUNTS_BY_TERM_SQL = f"""WITH {SILVER_CTE}, {LABELLED_CTE}
SELECT termo, count(*) AS qtd FROM labelled WHERE termo IS NOT NULL GROUP BY termo"""

GOLD_COUNTS_BY_TERM_WHOLE_WORD_SQL = f"""WITH {SILVER_CTE},
toks AS (SELECT id, regexp_extract_all(lower(titulo), '[\\p{{L}}\\p{{N}}]+') AS t FROM silver WHERE titulo IS NOT NULL),
lab AS (SELECT id, (SELECT r.label FROM term_rules r WHERE list_contains(t, r.keyword)
                    ORDER BY r.rule_order LIMIT 1) AS termo FROM toks)
SELECT termo, count(*) AS qtd FROM lab WHERE termo IS NOT NULL GROUP BY termo"""

CLASSIFY_TITLES_FIRST_MATCH_SQL = f"""WITH {SILVER_CTE}, {LABELLED_CTE}
SELECT id, termo FROM labelled"""

BRONZE_KEY_DUPLICATES_SQL = """
SELECT titulo, data_publicacao, count(*) AS n FROM news_bronze
WHERE titulo IS NOT NULL AND data_publicacao IS NOT NULL
GROUP BY titulo, data_publicacao HAVING count(*) > 1"""

LATEST_ARTICLES_NULLS_FIRST_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(row_number() OVER (ORDER BY data_publicacao DESC NULLS FIRST, id) AS INTEGER) AS pos,
       id, titulo, url, data_publicacao
FROM silver ORDER BY data_publicacao DESC NULLS FIRST, id LIMIT 5"""

DIGEST_ITEMS_CTE = """
items AS (
  SELECT CAST(row_number() OVER (ORDER BY data_publicacao DESC, id) AS INTEGER) AS pos, id,
         strftime(data_publicacao, '%d/%m/%Y %H:%M') AS data_text, titulo, url
  FROM silver WHERE data_publicacao IS NOT NULL
  ORDER BY data_publicacao DESC, id LIMIT 5
)"""

DIGEST_ITEMS_SQL = f"""WITH {SILVER_CTE}, {DIGEST_ITEMS_CTE}
SELECT pos, id, data_text,
       '*Notícia:* ' || coalesce(titulo, 'None') || chr(10) || '*URL:* ' || coalesce(url, 'None')
       || chr(10) || '*Data:* ' || data_text || chr(10) || chr(10) AS item
FROM items"""

LATEST_NEWS_DIGEST_SQL = f"""WITH {SILVER_CTE}, {DIGEST_ITEMS_CTE}
SELECT '🔔 *Últimas Notícias:*' || chr(10) || chr(10) || coalesce(string_agg(
         '*Notícia:* ' || coalesce(titulo, 'None') || chr(10) || '*URL:* ' || coalesce(url, 'None')
         || chr(10) || '*Data:* ' || data_text || chr(10) || chr(10), '' ORDER BY pos), '') AS text
FROM items"""

LATEST_NEWS_DIGEST_ESCAPED_SQL = f"""WITH {SILVER_CTE}, {DIGEST_ITEMS_CTE}
SELECT '🔔 *Últimas Notícias:*' || chr(10) || chr(10) || coalesce(string_agg(
         '*Notícia:* ' || regexp_replace(coalesce(titulo, 'None'), '([_*`\\[])', '\\\\\\1', 'g') || chr(10)
         || '*URL:* ' || regexp_replace(coalesce(url, 'None'), '([_*`\\[])', '\\\\\\1', 'g')
         || chr(10) || '*Data:* ' || data_text || chr(10) || chr(10), '' ORDER BY pos), '') AS text
FROM items"""

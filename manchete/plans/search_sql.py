"""Reference SQL (DuckDB dialect) stating what the search jobs return.

Views carry the stored tables' names (``search_corpus``, ``search_requests``).
"""

# Documents with their distinct-token list and token count.
DOCS_CTE = r"""
docs AS (
  SELECT id, lang,
         regexp_extract_all(lower(concat_ws(' ', titulo, descricao, conteudo_completo)), '[\p{L}\p{N}]+') AS toks
  FROM search_corpus
)"""

SEARCH_ARTICLES_SQL = f"""WITH {DOCS_CTE}
SELECT id FROM docs
WHERE lang = 'pt' AND list_has_all(toks, ['inteligência', 'artificial'])"""

RELEVANCE_TOP_K_SQL = f"""WITH {DOCS_CTE},
corpus AS (SELECT id, toks, len(toks) AS l FROM docs WHERE lang = 'pt'),
q(t) AS (VALUES ('inteligência'), ('artificial')),
stats AS (SELECT count(*) AS n, avg(l) AS avglen FROM corpus),
tf AS (SELECT c.id, q.t, c.l, len(list_filter(c.toks, lambda x: x = q.t)) AS tf FROM corpus c, q),
df AS (SELECT t, count(*) FILTER (WHERE tf > 0) AS df FROM tf GROUP BY t),
scored AS (
  SELECT tf.id,
         round(sum(ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
                   / (tf.tf + 1.2 * (0.25 + 0.75 * tf.l / s.avglen))), 6) AS score,
         min(tf.tf) AS min_tf
  FROM tf JOIN df USING (t) CROSS JOIN stats s
  GROUP BY tf.id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, score
FROM scored WHERE min_tf > 0
ORDER BY score DESC, id LIMIT 10"""

SEARCH_HITS_PER_REQUEST_SQL = f"""WITH {DOCS_CTE},
req AS (
  SELECT request_id, language,
         list_distinct(regexp_extract_all(lower(q), '[\\p{{L}}\\p{{N}}]+')) AS qt
  FROM search_requests
)
SELECT r.request_id,
       CASE WHEN len(r.qt) = 0 THEN NULL ELSE
         (SELECT count(*) FROM docs d
          WHERE (r.language IS NULL OR d.lang = r.language) AND list_has_all(d.toks, r.qt)) END AS n_hits
FROM req r"""

TOP_HITS_PER_REQUEST_SQL = f"""WITH {DOCS_CTE},
req AS (
  SELECT request_id, language,
         list_distinct(regexp_extract_all(lower(q), '[\\p{{L}}\\p{{N}}]+')) AS qt
  FROM search_requests
),
live AS (SELECT * FROM req WHERE len(qt) > 0),
rq AS (SELECT request_id, language, unnest(qt) AS t FROM live),
scopes AS (SELECT DISTINCT language FROM live),
sc AS (SELECT s.language, count(*) AS n, avg(len(d.toks)) AS avglen
       FROM scopes s JOIN docs d ON s.language IS NULL OR d.lang = s.language GROUP BY s.language),
tok AS (SELECT DISTINCT language, t FROM rq),
dfs AS (SELECT k.language, k.t, count(*) AS df
        FROM tok k JOIN docs d ON (k.language IS NULL OR d.lang = k.language) AND list_contains(d.toks, k.t)
        GROUP BY k.language, k.t),
hits AS (SELECT r.request_id, r.language, d.id, d.toks
         FROM live r JOIN docs d ON (r.language IS NULL OR d.lang = r.language) AND list_has_all(d.toks, r.qt)),
terms AS (SELECT h.request_id, h.language, h.id, len(h.toks) AS l, rq.t,
                 len(list_filter(h.toks, lambda x: x = rq.t)) AS tf
          FROM hits h JOIN rq ON rq.request_id = h.request_id),
scored AS (
  SELECT x.request_id, x.id,
         round(sum(ln(1 + (sc.n - dfs.df + 0.5) / (dfs.df + 0.5)) * x.tf * 2.2
                   / (x.tf + 1.2 * (0.25 + 0.75 * x.l / sc.avglen))), 6) AS score
  FROM terms x
  JOIN sc ON sc.language IS NOT DISTINCT FROM x.language
  JOIN dfs ON dfs.language IS NOT DISTINCT FROM x.language AND dfs.t = x.t
  GROUP BY x.request_id, x.id
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, score
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id) AS rank FROM scored)
WHERE rank <= 10"""

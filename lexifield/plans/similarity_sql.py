"""Reference SQL (DuckDB dialect) for the similarity jobs, written from the definitions.

JS is computed here straight from ``KL(p_a||m)/2 + KL(p_b||m)/2`` over the
union of both words' contexts, not from the shared-context shortcut the
Spark jobs use, so a comparison checks that identity too.
"""

from lexifield.plans.reviews_sql import _DOCS


def _filtered(list_name: str) -> str:
    return _DOCS + f""",
stop AS (SELECT DISTINCT word FROM stop_words WHERE list_name = '{list_name}'),
ctoks AS (
  SELECT file_name, line_no, list_transform(regexp_extract_all(text, '[a-zA-Z'']+'), lambda x: lower(x)) AS tk
  FROM docs
),
fcounts AS (
  SELECT t AS word, count(*) AS n FROM ctoks, unnest(tk) AS u(t) WHERE t NOT IN (SELECT word FROM stop) GROUP BY 1
),
fcells AS (
  SELECT c.word, c.context, c.weight FROM cells c
  JOIN fcounts a ON a.word = c.word JOIN fcounts b ON b.word = c.context
  WHERE a.n >= 10 AND b.n >= 10
    AND c.word NOT IN (SELECT word FROM stop) AND c.context NOT IN (SELECT word FROM stop)
),
fdist AS (SELECT word, context, weight / sum(weight) OVER (PARTITION BY word) AS p FROM fcells),
fscores AS (
  SELECT d.word, any_value(w.n) AS n,
         sum(d.p * ln(d.p / (v.n / (SELECT sum(n) FROM fcounts)))) AS kl
  FROM fdist d JOIN fcounts v ON v.word = d.context JOIN fcounts w ON w.word = d.word
  GROUP BY 1
),
sig AS (
  SELECT word, n * kl AS score, row_number() OVER (ORDER BY round(n * kl, 3) DESC, word) AS rank
  FROM fscores QUALIFY rank <= 30
),
sdist AS (SELECT * FROM fdist WHERE word IN (SELECT word FROM sig))
"""


_JS = """
SELECT a.word AS word_a, b.word AS word_b,
       greatest(0.0, least(ln(2), (
         SELECT 0.5 * coalesce(sum(CASE WHEN pa > 0 THEN pa * ln(pa / ((pa + pb) / 2)) END), 0)
              + 0.5 * coalesce(sum(CASE WHEN pb > 0 THEN pb * ln(pb / ((pa + pb) / 2)) END), 0)
         FROM (
           SELECT coalesce(x.p, 0) AS pa, coalesce(y.p, 0) AS pb
           FROM (SELECT context, p FROM {dist} WHERE word = a.word) x
           FULL OUTER JOIN (SELECT context, p FROM {dist} WHERE word = b.word) y USING (context)
         )
       ))) AS js
FROM (SELECT DISTINCT word FROM {dist}) a, (SELECT DISTINCT word FROM {dist}) b
WHERE a.word < b.word
"""

REVIEW_FILTERED_PAIRS_SQL = "WITH" + _filtered("a") + "SELECT word, context, weight FROM fcells"

FILTERED_WORD_SCORES_SQL = "WITH" + _filtered("a") + "SELECT word, n, kl, n * kl AS score FROM fscores"

SIGNATURE_WORDS_TOP_K_SQL = "WITH" + _filtered("a") + "SELECT CAST(rank AS INTEGER) AS rank, word, score FROM sig"

SIGNATURE_WORDS_BY_THRESHOLD_SQL = "WITH" + _filtered("a") + """
SELECT word, n * kl AS score FROM fscores WHERE round(n * kl, 3) >= 400000
"""

REVIEW_TERM_DICTIONARY_SQL = "WITH" + _filtered("a") + """,
terms AS (SELECT word AS term FROM fcells UNION SELECT context FROM fcells)
SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx, term FROM terms
"""

SIGNATURE_SIMILARITY_SQL = "WITH" + _filtered("a") + _JS.format(dist="sdist")

SIMILARITY_MODEL_SUMMARY_SQL = "WITH" + _filtered("a") + """,
terms AS (SELECT word AS term FROM fcells UNION SELECT context FROM fcells)
SELECT (SELECT count(DISTINCT word) FROM sdist) AS vectors,
       (SELECT count(*) FROM terms) AS terms,
       (SELECT count(*) FROM sig) AS signatures,
       (SELECT count(*) FROM sig a, sig b WHERE a.word < b.word) AS divergences
"""

# Assignments: least JS (rounded to 10 decimals) to a signature word, ties to the first center.
SIGNATURE_ASSIGNMENTS_SQL = "WITH" + _filtered("b") + """,
words AS (SELECT DISTINCT word FROM fdist),
grid AS (
  SELECT w.word, s.word AS center,
         greatest(0.0, least(ln(2), (
           SELECT 0.5 * coalesce(sum(CASE WHEN pa > 0 THEN pa * ln(pa / ((pa + pb) / 2)) END), 0)
                + 0.5 * coalesce(sum(CASE WHEN pb > 0 THEN pb * ln(pb / ((pa + pb) / 2)) END), 0)
           FROM (
             SELECT coalesce(x.p, 0) AS pa, coalesce(y.p, 0) AS pb
             FROM (SELECT context, p FROM fdist WHERE word = w.word) x
             FULL OUTER JOIN (SELECT context, p FROM fdist WHERE word = s.word) y USING (context)
           )
         ))) AS js
  FROM words w, sig s
)
SELECT word, center, js FROM grid
QUALIFY row_number() OVER (PARTITION BY word ORDER BY round(js, 10), center) = 1
"""

SIGNATURE_WORD_CLUSTERS_SQL = SIGNATURE_ASSIGNMENTS_SQL.replace(
    "SELECT word, center, js FROM grid\nQUALIFY",
    "SELECT * FROM grid\nQUALIFY",
).join(["SELECT center, list_sort(list(word)) AS members, count(*) AS size, avg(js) AS mean_js FROM (", ") GROUP BY center"])

SIGNATURE_VECTORS_SQL = "WITH" + _filtered("a") + """,
terms AS (SELECT word AS term FROM fcells UNION SELECT context FROM fcells),
dict AS (SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx, term FROM terms)
SELECT s.word, CAST((SELECT count(*) FROM dict) AS INTEGER) AS size,
       list(d.idx ORDER BY d.idx) AS indices, list(s.p ORDER BY d.idx) AS "values", any_value(c.n) AS n
FROM sdist s JOIN dict d ON d.term = s.context JOIN fcounts c ON c.word = s.word
GROUP BY s.word
"""

# The filtered profile within each dump file, and each file's ten best scores.
CATEGORY_SIGNATURE_WORDS_SQL = "WITH" + _DOCS + """,
stop AS (SELECT DISTINCT word FROM stop_words WHERE list_name = 'a'),
ctoks AS (
  SELECT file_name, line_no, list_transform(regexp_extract_all(text, '[a-zA-Z'']+'), lambda x: lower(x)) AS tk
  FROM docs
),
fcounts AS (
  SELECT file_name, t AS word, count(*) AS n FROM ctoks, unnest(tk) AS u(t)
  WHERE t NOT IN (SELECT word FROM stop) GROUP BY 1, 2
),
ftotal AS (SELECT file_name, sum(n) AS big_n FROM fcounts GROUP BY 1),
pcells AS (
  SELECT file_name, tk[1] AS word, tk[j] AS context, count(*)::DOUBLE AS weight
  FROM toks, unnest(range(2, len(tk) + 1)) AS u(j) WHERE tk[j] <> tk[1] GROUP BY 1, 2, 3
),
fcells AS (
  SELECT c.file_name, c.word, c.context, c.weight FROM pcells c
  JOIN fcounts a ON a.file_name = c.file_name AND a.word = c.word
  JOIN fcounts b ON b.file_name = c.file_name AND b.word = c.context
  WHERE a.n >= 10 AND b.n >= 10
    AND c.word NOT IN (SELECT word FROM stop) AND c.context NOT IN (SELECT word FROM stop)
),
fdist AS (
  SELECT file_name, word, context, weight / sum(weight) OVER (PARTITION BY file_name, word) AS p FROM fcells
),
fscores AS (
  SELECT d.file_name, d.word, any_value(w.n) AS n, sum(d.p * ln(d.p / (v.n / t.big_n))) AS kl
  FROM fdist d
  JOIN fcounts v ON v.file_name = d.file_name AND v.word = d.context
  JOIN fcounts w ON w.file_name = d.file_name AND w.word = d.word
  JOIN ftotal t ON t.file_name = d.file_name
  GROUP BY 1, 2
)
SELECT file_name,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(n * kl, 3) DESC, word) AS INTEGER) AS rank,
       word, n * kl AS score
FROM fscores QUALIFY rank <= 10
"""

"""Reference SQL (DuckDB dialect) for the triple jobs, written from the definitions.

Divergences here sum over each word's own contexts with the other word's
probability (0 when absent), for every pair of words, rather than using the
shared-context shortcut of the Spark jobs.
"""

_CELLS = r"""
parsed AS (
  SELECT line_no, value, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f FROM count_lines
),
valid AS (
  SELECT line_no,
         CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS cnt,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS context
  FROM parsed
  WHERE len(f) = 3
    AND regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                          '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
),
tc AS (SELECT word, context, sum(cnt) AS weight, count(*) AS lines FROM valid WHERE cnt > 0 GROUP BY 1, 2),
d AS (SELECT word, context, weight / sum(weight) OVER (PARTITION BY word) AS p FROM tc),
m AS (SELECT word, sum(weight) AS mass FROM tc GROUP BY 1),
w AS (SELECT DISTINCT word FROM d),
pairs AS (SELECT a.word AS word_a, b.word AS word_b FROM w a JOIN w b ON a.word < b.word)
"""

_JS = """,
ta AS (
  SELECT pr.word_a, pr.word_b, sum(x.p * ln(2 * x.p / (x.p + coalesce(y.p, 0)))) AS s
  FROM pairs pr JOIN d x ON x.word = pr.word_a
  LEFT JOIN d y ON y.word = pr.word_b AND y.context = x.context
  GROUP BY 1, 2
),
tb AS (
  SELECT pr.word_a, pr.word_b, sum(y.p * ln(2 * y.p / (y.p + coalesce(x.p, 0)))) AS s
  FROM pairs pr JOIN d y ON y.word = pr.word_b
  LEFT JOIN d x ON x.word = pr.word_a AND x.context = y.context
  GROUP BY 1, 2
),
js AS (
  SELECT word_a, word_b, greatest(0.0, least(ln(2), 0.5 * ta.s + 0.5 * tb.s)) AS js
  FROM ta JOIN tb USING (word_a, word_b)
)
"""

_HEAVY = """,
top AS (SELECT word FROM m ORDER BY mass DESC, word LIMIT 20),
wanted AS (SELECT a.word AS word_a, b.word AS word_b FROM top a JOIN top b ON a.word < b.word)
"""

TRIPLE_COUNTS_SQL = "WITH" + _CELLS + "SELECT word, context, weight, lines FROM tc"

TRIPLE_CONTEXT_DICTIONARY_SQL = "WITH" + _CELLS + """
SELECT CAST(row_number() OVER (ORDER BY context) - 1 AS INTEGER) AS idx, context AS term
FROM (SELECT DISTINCT context FROM tc)
"""

TRIPLE_SIMILARITY_SQL = "WITH" + _CELLS + _JS + "SELECT word_a, word_b, js FROM js"

TRIPLE_JS_FOR_PAIRS_SQL = "WITH" + _CELLS + _JS + _HEAVY + """
SELECT js.word_a, js.word_b, js.js FROM js JOIN wanted USING (word_a, word_b)
"""

TRIPLE_MODEL_SUMMARY_SQL = "WITH" + _CELLS + """
SELECT (SELECT count(*) FROM w) AS vectors,
       (SELECT count(DISTINCT context) FROM tc) AS terms,
       (SELECT count(*) FROM pairs) AS divergences,
       (SELECT count(*) FROM parsed) - (SELECT count(*) FROM valid) AS malformed_lines
"""

TRIPLE_NEAREST_NEIGHBOURS_SQL = "WITH" + _CELLS + _JS + """,
both_ways AS (
  SELECT word_a AS word, word_b AS neighbour, js FROM js
  UNION ALL SELECT word_b, word_a, js FROM js
)
SELECT word, neighbour, js FROM both_ways
QUALIFY row_number() OVER (PARTITION BY word ORDER BY round(js, 10), neighbour) = 1
"""

JS_DISTANCE_SQL = "WITH" + _CELLS + _JS + "SELECT word_a, word_b, sqrt(greatest(js, 0)) AS distance FROM js"

MIXTURE_DISTRIBUTION_SQL = "WITH" + _CELLS + _HEAVY + """,
ctx AS (
  SELECT wa.word_a, wa.word_b, x.context FROM wanted wa JOIN d x ON x.word = wa.word_a
  UNION SELECT wa.word_a, wa.word_b, y.context FROM wanted wa JOIN d y ON y.word = wa.word_b
)
SELECT c.word_a, c.word_b, c.context,
       (ma.mass * coalesce(x.p, 0) + mb.mass * coalesce(y.p, 0)) / (ma.mass + mb.mass) AS q
FROM ctx c
JOIN m ma ON ma.word = c.word_a JOIN m mb ON mb.word = c.word_b
LEFT JOIN d x ON x.word = c.word_a AND x.context = c.context
LEFT JOIN d y ON y.word = c.word_b AND y.context = c.context
"""

# KL of each side from the count-weighted mixture, over that side's own contexts.
_WEIGHTED = """,
ka AS (
  SELECT pr.word_a, pr.word_b,
         sum(x.p * ln(x.p / ((ma.mass * x.p + mb.mass * coalesce(y.p, 0)) / (ma.mass + mb.mass)))) AS kl
  FROM pairs pr JOIN m ma ON ma.word = pr.word_a JOIN m mb ON mb.word = pr.word_b
  JOIN d x ON x.word = pr.word_a LEFT JOIN d y ON y.word = pr.word_b AND y.context = x.context
  GROUP BY 1, 2
),
kb AS (
  SELECT pr.word_a, pr.word_b,
         sum(y.p * ln(y.p / ((ma.mass * coalesce(x.p, 0) + mb.mass * y.p) / (ma.mass + mb.mass)))) AS kl
  FROM pairs pr JOIN m ma ON ma.word = pr.word_a JOIN m mb ON mb.word = pr.word_b
  JOIN d y ON y.word = pr.word_b LEFT JOIN d x ON x.word = pr.word_a AND x.context = y.context
  GROUP BY 1, 2
),
wk AS (
  SELECT ka.word_a, ka.word_b, ma.mass AS n_a, mb.mass AS n_b,
         greatest(0.0, ka.kl) AS kl_a, greatest(0.0, kb.kl) AS kl_b
  FROM ka JOIN kb USING (word_a, word_b) JOIN m ma ON ma.word = ka.word_a JOIN m mb ON mb.word = ka.word_b
)
"""

WEIGHTED_JS_SQL = "WITH" + _CELLS + _WEIGHTED + """
SELECT word_a, word_b, n_a * kl_a + n_b * kl_b AS score, exp(-(n_a * kl_a + n_b * kl_b)) AS prob FROM wk
"""

CROSS_WEIGHTED_JS_SQL = "WITH" + _CELLS + _WEIGHTED + """
SELECT word_a, word_b, n_b * kl_a + n_a * kl_b AS score FROM wk
"""

_BALLS = _JS + """,
dist2 AS (
  SELECT word_a AS word, word_b AS other, sqrt(greatest(js, 0)) AS dd FROM js
  UNION ALL SELECT word_b, word_a, sqrt(greatest(js, 0)) FROM js
  UNION ALL SELECT word, word, 0.0 FROM w
),
radii AS (SELECT unnest([0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS radius),
balls AS (
  SELECT x.word, r.radius, sum(CASE WHEN x.dd <= r.radius THEN mo.mass ELSE 0 END) AS mass
  FROM dist2 x JOIN m mo ON mo.word = x.other, radii r
  GROUP BY 1, 2
)
"""

BALL_MASS_SQL = "WITH" + _CELLS + _BALLS + "SELECT word, radius, mass FROM balls"

DISTANCE_CDF_SQL = "WITH" + _CELLS + _BALLS + """
SELECT b.radius, sum(mw.mass * b.mass) / ((SELECT sum(mass) FROM m) * (SELECT sum(mass) FROM m)) AS cdf
FROM balls b JOIN m mw ON mw.word = b.word GROUP BY 1
"""

POINTWISE_DIMENSION_SQL = "WITH" + _CELLS + _BALLS + """,
dims AS (SELECT word, regr_slope(ln(mass), ln(radius)) AS dimension FROM balls GROUP BY 1)
SELECT dims.word, dimension,
       (SELECT sum(m.mass * dims.dimension) / sum(m.mass) FROM dims JOIN m USING (word)) AS mean_dimension
FROM dims
"""

TRIPLE_VECTORS_SQL = "WITH" + _CELLS + """,
dict AS (
  SELECT CAST(row_number() OVER (ORDER BY context) - 1 AS INTEGER) AS idx, context
  FROM (SELECT DISTINCT context FROM tc)
)
SELECT d.word, CAST((SELECT count(*) FROM dict) AS INTEGER) AS size,
       list(x.idx ORDER BY x.idx) AS indices, list(d.p ORDER BY x.idx) AS "values", any_value(m.mass) AS mass
FROM d JOIN dict x USING (context) JOIN m USING (word)
GROUP BY d.word
"""

# Each noun's partner of least weighted score, taken from the score of every pair.
TRIPLE_WEIGHTED_NEAREST_SQL = f"""
WITH ws AS ({WEIGHTED_JS_SQL}),
both_ways AS (
  SELECT word_a AS word, word_b AS neighbour, score FROM ws
  UNION ALL
  SELECT word_b AS word, word_a AS neighbour, score FROM ws
)
SELECT word, neighbour, score FROM both_ways
QUALIFY row_number() OVER (PARTITION BY word ORDER BY round(score, 10), neighbour) = 1
"""

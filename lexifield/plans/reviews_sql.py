"""Reference SQL (DuckDB dialect) for the review jobs, written from the definitions.

Each constant runs over views named after the tables (``review_lines``,
``stop_words``) and states what the job of the same name returns.  The
tests compare the Spark jobs with them.
"""

# Review bodies: the second colon piece of lines whose first piece is review/text.
_DOCS_FROM_LINES = r"""
docs AS (
  SELECT file_name, line_no,
         coalesce(regexp_replace(string_split(value, ':')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS text
  FROM review_lines
  WHERE regexp_replace(string_split(value, ':')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'review/text'
),"""

# Tokens, counts and head-pair cells of a ``docs(file_name, line_no, text)`` relation.
DERIVED = """
toks AS (
  SELECT file_name, line_no, list_transform(regexp_extract_all(text, '[a-zA-Z]+'), lambda x: lower(x)) AS tk
  FROM docs
),
counts AS (
  SELECT t AS word, count(*) AS n FROM toks, unnest(tk) AS u(t) GROUP BY 1
),
cells AS (
  SELECT tk[1] AS word, tk[j] AS context, count(*)::DOUBLE AS weight
  FROM toks, unnest(range(2, len(tk) + 1)) AS u(j)
  WHERE tk[j] <> tk[1]
  GROUP BY 1, 2
)
"""

_DOCS = _DOCS_FROM_LINES + DERIVED

REVIEW_DOCS_SQL = "WITH" + _DOCS + "SELECT file_name, line_no, text FROM docs"

REVIEW_TOKENS_SQL = "WITH" + _DOCS + "SELECT file_name, line_no, tk AS tokens FROM toks"

REVIEW_WORD_COUNTS_SQL = "WITH" + _DOCS + "SELECT word, n FROM counts"

REVIEW_WORD_RANKING_SQL = "WITH" + _DOCS + """
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank
FROM counts WHERE n >= 10
"""

REVIEW_CORPUS_SUMMARY_SQL = "WITH" + _DOCS + """
SELECT (SELECT count(*) FROM docs) AS docs,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM counts) AS tokens,
       (SELECT count(*) FROM counts) AS distinct_words,
       (SELECT count(*) FROM counts WHERE n >= 10) AS frequent_words
"""

REVIEW_PAIR_COUNTS_SQL = "WITH" + _DOCS + "SELECT word, context, weight FROM cells"

REVIEW_PAIR_TOTALS_SQL = "WITH" + _DOCS + "SELECT word, sum(weight) AS total FROM cells GROUP BY 1"

BACKGROUND_DISTRIBUTION_SQL = "WITH" + _DOCS + """
SELECT word AS context, n / (SELECT sum(n) FROM counts) AS q FROM counts
"""

REVIEW_HEAD_PAIRS_SQL = "WITH" + _DOCS + """
SELECT file_name, line_no, tk[1] AS word, tk[j] AS context, count(*)::DOUBLE AS weight
FROM toks, unnest(range(2, len(tk) + 1)) AS u(j)
WHERE tk[j] <> tk[1]
GROUP BY 1, 2, 3, 4
"""

FREQUENT_HEAD_PAIRS_SQL = "WITH" + _DOCS + """
SELECT c.word, c.context, c.weight FROM cells c JOIN counts w ON w.word = c.word WHERE w.n >= 10
"""

CONTEXT_DISTRIBUTIONS_SQL = "WITH" + _DOCS + """,
kept AS (SELECT c.* FROM cells c JOIN counts w ON w.word = c.word WHERE w.n >= 10)
SELECT word, context, weight / sum(weight) OVER (PARTITION BY word) AS p FROM kept
"""

PAIR_STATISTICS_SQL = "WITH" + _DOCS + """,
kept AS (SELECT c.* FROM cells c JOIN counts w ON w.word = c.word WHERE w.n >= 10)
SELECT k.word, k.context, k.weight, sum(k.weight) OVER (PARTITION BY k.word) AS total, v.n AS context_n
FROM kept k JOIN counts v ON v.word = k.context
"""

# KL straight from its definition: sum of p ln(p / q).
KL = """,
total AS (SELECT sum(n) AS big_n FROM counts),
kept AS (SELECT c.* FROM cells c JOIN counts w ON w.word = c.word WHERE w.n >= 10),
rowsum AS (SELECT word, sum(weight) AS s FROM kept GROUP BY 1),
kl AS (
  SELECT k.word, sum((k.weight / r.s) * ln((k.weight / r.s) / (v.n / t.big_n))) AS kl
  FROM kept k JOIN rowsum r USING (word) JOIN counts v ON v.word = k.context, total t
  GROUP BY 1
)
"""

REVIEW_KL_RANKING_SQL = "WITH" + _DOCS + KL + """
SELECT word, kl, CAST(row_number() OVER (ORDER BY round(kl, 10) DESC, word) AS INTEGER) AS rank FROM kl
"""

REVIEW_SCORE_RANKING_SQL = "WITH" + _DOCS + KL + """
SELECT kl.word, c.n * kl.kl AS score, kl.kl, c.n,
       CAST(row_number() OVER (ORDER BY round(c.n * kl.kl, 3) DESC, kl.word) AS INTEGER) AS rank
FROM kl JOIN counts c USING (word)
"""

REVIEW_COOCCURRENCE_SUMMARY_SQL = "WITH" + _DOCS + KL + """
SELECT (SELECT count(*) FROM docs) AS docs,
       (SELECT CAST(sum(n) AS BIGINT) FROM counts) AS tokens,
       (SELECT count(*) FROM counts) AS distinct_words,
       (SELECT count(*) FROM cells) AS distinct_pairs,
       (SELECT count(*) FROM kl) AS scored_words
"""

CAPPED_WORD_COUNTS_SQL = "WITH" + _DOCS + """
SELECT word, n FROM counts WHERE n >= 10 AND n <= floor(0.1 * (SELECT count(*) FROM docs))
"""

CATEGORY_WORD_RANKING_SQL = "WITH" + _DOCS + """,
fc AS (SELECT file_name, t AS word, count(*) AS n FROM toks, unnest(tk) AS u(t) GROUP BY 1, 2)
SELECT file_name, word, n,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS INTEGER) AS rank
FROM fc WHERE n >= 10
"""

CATEGORY_KL_RANKING_SQL = "WITH" + _DOCS + """,
fc AS (SELECT file_name, t AS word, count(*) AS n FROM toks, unnest(tk) AS u(t) GROUP BY 1, 2),
ft AS (SELECT file_name, sum(n) AS big_n FROM fc GROUP BY 1),
fcells AS (
  SELECT file_name, tk[1] AS word, tk[j] AS context, count(*)::DOUBLE AS weight
  FROM toks, unnest(range(2, len(tk) + 1)) AS u(j) WHERE tk[j] <> tk[1] GROUP BY 1, 2, 3
),
kept AS (SELECT c.* FROM fcells c JOIN fc w USING (file_name, word) WHERE w.n >= 10),
rowsum AS (SELECT file_name, word, sum(weight) AS s FROM kept GROUP BY 1, 2),
kl AS (
  SELECT k.file_name, k.word, sum((k.weight / r.s) * ln((k.weight / r.s) / (v.n / t.big_n))) AS kl
  FROM kept k JOIN rowsum r USING (file_name, word)
  JOIN fc v ON v.file_name = k.file_name AND v.word = k.context
  JOIN ft t ON t.file_name = k.file_name
  GROUP BY 1, 2
)
SELECT file_name, word, kl,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(kl, 10) DESC, word) AS INTEGER) AS rank
FROM kl
"""

_DOC_PAIRS = """,
vocab AS (SELECT word FROM counts WHERE n >= 10),
tf AS (
  SELECT file_name, line_no, t AS word, count(*) AS tf
  FROM toks, unnest(tk) AS u(t) WHERE t IN (SELECT word FROM vocab) GROUP BY 1, 2, 3
),
dpairs AS (
  SELECT a.word, b.word AS context, sum(a.tf * b.tf)::DOUBLE AS weight
  FROM tf a JOIN tf b ON a.file_name = b.file_name AND a.line_no = b.line_no AND a.word <> b.word
  GROUP BY 1, 2
)
"""

REVIEW_DOCUMENT_PAIRS_SQL = "WITH" + _DOCS + _DOC_PAIRS + "SELECT word, context, weight FROM dpairs"

DOCUMENT_CONTEXT_KL_RANKING_SQL = "WITH" + _DOCS + _DOC_PAIRS + """,
total AS (SELECT sum(n) AS big_n FROM counts),
rowsum AS (SELECT word, sum(weight) AS s FROM dpairs GROUP BY 1),
kl AS (
  SELECT k.word, sum((k.weight / r.s) * ln((k.weight / r.s) / (v.n / t.big_n))) AS kl
  FROM dpairs k JOIN rowsum r USING (word) JOIN counts v ON v.word = k.context, total t
  GROUP BY 1
)
SELECT word, kl, CAST(row_number() OVER (ORDER BY round(kl, 10) DESC, word) AS INTEGER) AS rank FROM kl
"""

DUMP_INCREMENTAL_WORD_COUNTS_SQL = "WITH" + _DOCS + """
SELECT t AS word, count(*) AS n, count(DISTINCT file_name) AS files FROM toks, unnest(tk) AS u(t) GROUP BY 1
"""

REVIEW_DOCS_FULL_TEXT_SQL = r"""
SELECT file_name, line_no,
       CASE WHEN strpos(value, ':') = 0 THEN ''
            ELSE regexp_replace(substr(value, strpos(value, ':') + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS text
FROM review_lines
WHERE regexp_replace(string_split(value, ':')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'review/text'
"""

REVIEW_TOKENS_CONTRACTIONS_SQL = "WITH" + _DOCS + """
SELECT file_name, line_no, list_transform(regexp_extract_all(text, '[a-zA-Z'']+'), lambda x: lower(x)) AS tokens
FROM docs
"""

REVIEW_TOKENS_WITHOUT_STOPWORDS_SQL = "WITH" + _DOCS + """,
stop AS (SELECT list(DISTINCT word) AS l FROM stop_words WHERE list_name = 'a')
SELECT file_name, line_no,
       list_filter(list_transform(regexp_extract_all(text, '[a-zA-Z'']+'), lambda x: lower(x)),
                   lambda x: NOT list_contains(stop.l, x)) AS tokens
FROM docs, stop
"""

SPELLING_CANDIDATES_SQL = "WITH" + _DOCS + """
SELECT r.word, any_value(r.n) AS n, min_by(f.word, (-f.n, f.word)) AS suggestion, max(f.n) AS suggestion_n
FROM counts r JOIN counts f ON r.n < 10 AND f.n >= 10 AND damerau_levenshtein(r.word, f.word) = 1
GROUP BY r.word
"""

# Score of a word with n of the t tokens here and a share of q elsewhere.
EXCESS = "t * (n / t * ln(n / t / q) + CASE WHEN n < t THEN (1 - n / t) * ln((1 - n / t) / (1 - q)) ELSE 0 END)"

REVIEW_PHRASES_SQL = "WITH docs AS (" + REVIEW_DOCS_FULL_TEXT_SQL + f"""),
sentences AS (
  SELECT list_transform(regexp_extract_all(s, '[a-zA-Z'']+'), lambda x: lower(x)) AS tk FROM docs, unnest(string_split(text, '.')) AS u(s)
),
pairs AS (SELECT tk[i] AS first, tk[i + 1] AS second FROM sentences, unnest(range(1, len(tk))) AS u(i)),
counts AS (SELECT first, second, count(*) AS n FROM pairs GROUP BY ALL),
shares AS (
  SELECT *, sum(n) OVER (PARTITION BY first) AS t, sum(n) OVER (PARTITION BY second) / sum(n) OVER () AS q FROM counts
),
scored AS (SELECT *, {EXCESS} AS score FROM shares WHERE n >= 10 AND n / t > q),
stop AS (SELECT word FROM stop_words WHERE list_name = 'b')
SELECT first, second, n, score, CAST(row_number() OVER (ORDER BY round(score, 3) DESC, first, second) AS INTEGER) AS rank
FROM scored WHERE score >= 0.0005 AND first NOT IN (FROM stop) AND second NOT IN (FROM stop)
"""

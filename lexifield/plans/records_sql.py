"""Reference SQL (DuckDB dialect) for the record and sentence jobs."""

from lexifield.plans.reviews_sql import _DOCS, EXCESS

# Unicode White_Space, written out as a class because the SQL engine's \s is ASCII only.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_RECORDS = f"""
stripped AS (
  SELECT file_name, line_no, regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g') AS line FROM review_lines
),
marked AS (SELECT *, strpos(line, ':') AS c FROM stripped),
scanned AS (
  SELECT *, coalesce(max(CASE WHEN c = 0 THEN line_no END) OVER (
           PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS rec
  FROM marked
),
fields AS (
  SELECT file_name, rec, line_no, substr(line, 1, c - 1) AS key, substr(line, c + 2) AS val FROM scanned WHERE c > 0
),
lastv AS (
  SELECT file_name, rec, key, arg_max(val, line_no) AS val, min(line_no) AS first FROM fields GROUP BY ALL
),
records AS (
  SELECT file_name, min(first) AS first_line_no,
         map(list(key ORDER BY key), list(val ORDER BY key)) AS fields,
         list(struct_pack(k := key, v := val) ORDER BY key) AS entries
  FROM lastv GROUP BY file_name, rec
)
"""

REVIEW_RECORDS_SQL = "WITH" + _RECORDS + "SELECT file_name, first_line_no, fields FROM records"

REVIEW_SAMPLE_SQL = "WITH" + _RECORDS + """
SELECT file_name, first_line_no, fields FROM records
ORDER BY md5(concat_ws('|', '1000', file_name, CAST(first_line_no AS VARCHAR))), file_name, first_line_no
LIMIT 20000
"""

REVIEW_TEXT_PREVIEW_SQL = "WITH" + _RECORDS + """
SELECT file_name, first_line_no, replace(fields['review/text'], chr(10), ' ') AS text
FROM records WHERE fields['review/text'] IS NOT NULL
ORDER BY file_name, first_line_no LIMIT 10
"""

DUPLICATE_REVIEW_RECORDS_SQL = "WITH" + _RECORDS + """
SELECT min_by(file_name, (file_name, first_line_no)) AS file_name,
       min_by(first_line_no, (file_name, first_line_no)) AS first_line_no,
       count(*) AS copies
FROM records GROUP BY entries HAVING count(*) >= 2
"""

_SENTENCES = """,
bodies AS (SELECT file_name, line_no, rtrim(text, '.') AS body FROM docs),
split AS (SELECT file_name, line_no, string_split(body, '.') AS parts FROM bodies WHERE body <> ''),
sentences AS (
  SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS sentence_no, parts[i] AS sentence
  FROM split, unnest(range(1, len(parts) + 1)) AS u(i)
)
"""

REVIEW_SENTENCES_SQL = "WITH" + _DOCS + _SENTENCES + "SELECT * FROM sentences"

SEARCH_REVIEW_SENTENCES_SQL = "WITH" + _DOCS + _SENTENCES + """
SELECT file_name, line_no, sentence_no, lower(sentence) AS sentence FROM sentences
WHERE contains(lower(sentence), 'first') AND contains(lower(sentence), 'well')
"""

# Every occurrence gives each other position holding a different word 1 / (L - tf(w)).
_SENTENCE_MODEL = _SENTENCES + """,
vocab AS (SELECT word FROM counts WHERE n >= 10),
stoks AS (
  SELECT file_name, line_no, sentence_no,
         list_transform(regexp_extract_all(sentence, '[a-zA-Z]+'), lambda x: lower(x)) AS tk
  FROM sentences
),
occ AS (
  SELECT file_name, line_no, sentence_no, j AS pos, tk[j] AS word
  FROM stoks, unnest(range(1, len(tk) + 1)) AS u(j)
  WHERE tk[j] IN (SELECT word FROM vocab)
),
occ2 AS (
  SELECT *, count(*) OVER (PARTITION BY file_name, line_no, sentence_no) AS len,
         count(*) OVER (PARTITION BY file_name, line_no, sentence_no, word) AS tf
  FROM occ
),
sw AS (
  SELECT a.word, b.word AS context, sum(1.0 / (a.len - a.tf)) AS weight
  FROM occ2 a JOIN occ2 b
    ON a.file_name = b.file_name AND a.line_no = b.line_no AND a.sentence_no = b.sentence_no AND a.word <> b.word
  GROUP BY 1, 2
),
smass AS (SELECT word, count(*) AS mass FROM occ2 WHERE len > tf GROUP BY 1),
sdist AS (SELECT sw.word, sw.context, sw.weight / smass.mass AS p, smass.mass FROM sw JOIN smass USING (word)),
avgctx AS (
  SELECT context, sum(mass * p) / (SELECT sum(mass) FROM smass) AS q FROM sdist GROUP BY 1
)
"""

SENTENCE_DISTRIBUTIONS_SQL = "WITH" + _DOCS + _SENTENCE_MODEL + "SELECT word, context, p, mass FROM sdist"

AVERAGE_CONTEXT_SQL = "WITH" + _DOCS + _SENTENCE_MODEL + "SELECT context, q FROM avgctx WHERE q > 0"

SANOV_SCORES_SQL = "WITH" + _DOCS + _SENTENCE_MODEL + """,
skl AS (
  SELECT d.word, any_value(d.mass) AS n, sum(d.p * ln(d.p / a.q)) AS kl
  FROM sdist d JOIN avgctx a USING (context) GROUP BY 1
)
SELECT word, n, kl, n * kl AS score, exp(-(n * kl)) AS prob,
       CAST(row_number() OVER (ORDER BY round(n * kl, 3) DESC, word) AS INTEGER) AS rank
FROM skl
"""

PRODUCT_KEYWORDS_SQL = "WITH" + _RECORDS + f""",
words AS (
  SELECT fields['product/productId'] AS product_id, lower(w) AS word
  FROM records, unnest(regexp_extract_all(fields['review/text'], '[a-zA-Z]+')) AS u(w)
  WHERE fields['product/productId'] IS NOT NULL
),
counts AS (SELECT product_id, word, count(*) AS n FROM words GROUP BY ALL),
shares AS (
  SELECT *, sum(n) OVER (PARTITION BY product_id) AS t, sum(n) OVER (PARTITION BY word) AS everywhere,
         sum(n) OVER (PARTITION BY word) / sum(n) OVER () AS q
  FROM counts
),
scored AS (SELECT *, {EXCESS} AS score FROM shares WHERE n / t > q AND everywhere >= 10)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY round(score, 3) DESC, word) AS INTEGER) AS rank, word, n, score
FROM scored WHERE score >= 0.0005 QUALIFY rank <= 10
"""

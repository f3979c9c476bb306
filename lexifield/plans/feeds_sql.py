"""Reference SQL (DuckDB dialect) for the feed jobs, over the ``review_feed`` and ``stop_words`` views."""

from lexifield.plans.records_sql import _WS
from lexifield.plans.reviews_sql import DERIVED, EXCESS, KL

_EVENTS = """
ev AS (SELECT * FROM review_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1),
last AS (
  SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrival_time DESC, event_id DESC) = 1
),
current AS (SELECT * FROM last WHERE action <> 'remove'),
ontime_new AS (
  SELECT *, CAST(review_time AS DATE) AS day FROM ev
  WHERE action = 'new' AND epoch_us(arrival_time) - epoch_us(review_time) <= 86400000000
)
"""

FEED_DISTINCT_EVENTS_SQL = "WITH" + _EVENTS + "SELECT * FROM ev"

FEED_EVENT_VALIDATION_SQL = "WITH" + _EVENTS + f""",
checked AS (
  SELECT event_id, action, review_id,
         CASE WHEN action = 'remove' THEN NULL
              WHEN score IS NULL OR score NOT IN (1.0, 2.0, 3.0, 4.0, 5.0) THEN 'bad_score'
              WHEN text IS NULL OR regexp_full_match(text, '{_WS}*') THEN 'blank_text' END AS reason
  FROM ev
)
SELECT event_id, action, review_id, reason IS NULL AS valid, reason FROM checked
"""

FEED_CURRENT_REVIEWS_SQL = "WITH" + _EVENTS + """
SELECT review_id, product_id, user_id, score, helpful_votes, total_votes, review_time, summary, text,
       event_id AS last_event_id, arrival_time AS updated_at
FROM current
"""

FEED_REVIEW_HISTORY_SQL = "WITH" + _EVENTS + """
SELECT e.review_id, min(e.arrival_time) AS first_arrival, count(*) FILTER (WHERE e.action = 'edit') AS edits,
       bool_or(e.action = 'remove') AS removed, any_value(l.action) AS last_action
FROM ev e JOIN last l USING (review_id) GROUP BY 1
"""

FEED_LATE_EVENTS_SQL = "WITH" + _EVENTS + """
SELECT event_id, action, review_id,
       CAST((epoch_us(arrival_time) - epoch_us(review_time)) // 1000000 AS BIGINT) AS delay_seconds
FROM ev WHERE epoch_us(arrival_time) - epoch_us(review_time) > 86400000000
"""

FEED_DAILY_PRODUCT_STATS_SQL = "WITH" + _EVENTS + """
SELECT day, product_id, count(*) AS reviews, avg(CASE WHEN score BETWEEN 1.0 AND 5.0 THEN score END) AS mean_score
FROM ontime_new GROUP BY 1, 2
"""

_DAILY = """,
daily AS (
  SELECT day, lower(t) AS word, count(*) AS n
  FROM ontime_new, unnest(regexp_extract_all(coalesce(text, ''), '[a-zA-Z]+')) AS u(t)
  GROUP BY 1, 2
)
"""

FEED_DAILY_WORD_COUNTS_SQL = "WITH" + _EVENTS + _DAILY + "SELECT day, word, n FROM daily"

FEED_DAILY_TOP_WORDS_SQL = "WITH" + _EVENTS + _DAILY + """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM daily WHERE word NOT IN (SELECT word FROM stop_words WHERE list_name = 'a')
QUALIFY rank <= 10
"""

FEED_LIVE_WORD_COUNTS_SQL = "WITH" + _EVENTS + """
SELECT lower(t) AS word, count(*) AS n, count(DISTINCT review_id) AS reviews
FROM current, unnest(regexp_extract_all(coalesce(text, ''), '[a-zA-Z]+')) AS u(t)
GROUP BY 1
"""

FEED_KL_RANKING_SQL = "WITH" + _EVENTS + """,
docs AS (SELECT review_id AS file_name, 0 AS line_no, coalesce(text, '') AS text FROM current),
""" + DERIVED + KL + """
SELECT word, kl, CAST(row_number() OVER (ORDER BY round(kl, 10) DESC, word) AS INTEGER) AS rank FROM kl
"""

FEED_DAILY_KL_RANKING_SQL = "WITH" + _EVENTS + """,
dtoks AS (
  SELECT day, list_transform(regexp_extract_all(coalesce(text, ''), '[a-zA-Z]+'), lambda x: lower(x)) AS tk
  FROM ontime_new
),
dc AS (SELECT day, t AS word, count(*) AS n FROM dtoks, unnest(tk) AS u(t) GROUP BY 1, 2),
dt AS (SELECT day, sum(n) AS big_n FROM dc GROUP BY 1),
dcells AS (
  SELECT day, tk[1] AS word, tk[j] AS context, count(*)::DOUBLE AS weight
  FROM dtoks, unnest(range(2, len(tk) + 1)) AS u(j) WHERE tk[j] <> tk[1] GROUP BY 1, 2, 3
),
kept AS (SELECT c.* FROM dcells c JOIN dc w USING (day, word) WHERE w.n >= 10),
rowsum AS (SELECT day, word, sum(weight) AS s FROM kept GROUP BY 1, 2),
kl AS (
  SELECT k.day, k.word, sum((k.weight / r.s) * ln((k.weight / r.s) / (v.n / t.big_n))) AS kl
  FROM kept k JOIN rowsum r USING (day, word)
  JOIN dc v ON v.day = k.day AND v.word = k.context
  JOIN dt t ON t.day = k.day
  GROUP BY 1, 2
)
SELECT day, word, kl,
       CAST(row_number() OVER (PARTITION BY day ORDER BY round(kl, 10) DESC, word) AS INTEGER) AS rank
FROM kl
"""

FEED_RISING_WORDS_SQL = "WITH" + _EVENTS + _DAILY + f""",
totals AS (SELECT day, sum(n) AS t FROM daily GROUP BY 1),
spans AS (SELECT a.day, any_value(a.t) AS t, sum(b.t) AS span FROM totals a JOIN totals b ON b.day BETWEEN a.day - 7 AND a.day GROUP BY 1),
recent AS (
  SELECT a.day, a.word, any_value(a.n) AS n, sum(b.n) AS eight
  FROM daily a JOIN daily b ON b.word = a.word AND b.day BETWEEN a.day - 7 AND a.day GROUP BY 1, 2
),
shares AS (SELECT *, eight / span AS q FROM recent JOIN spans USING (day)),
scored AS (SELECT *, {EXCESS} AS score FROM shares WHERE n / t > q)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY round(score, 3) DESC, word) AS INTEGER) AS rank, word, n,
       CAST(eight - n AS BIGINT) AS n_before, score
FROM scored WHERE score >= 0.0005 QUALIFY rank <= 10
"""

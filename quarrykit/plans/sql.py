"""DuckDB SQL stating what several jobs return, used to test the Spark jobs.

Each constant is a complete query over views named after the landing tables
(``track_lines``, ``catalog_lines``, ``account_lines``, ``stop_words``,
``documents``).  They restate the rules of the jobs independently of the
Spark code, in plain SQL.
"""

from __future__ import annotations


def _kept(table: str) -> str:
    """CTE keeping one copy per landed line: earliest landing, then smallest line_id."""
    return f"""{table}_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at, line_id) AS rn
    FROM {table}) WHERE rn = 1)"""


DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

TRACK_CTES = _kept("track_lines") + f""",
track_parts AS (SELECT *, string_split(line, ',') AS parts FROM track_lines_kept),
track_judged AS (
  SELECT *, CASE
    WHEN line IS NULL OR trim(line, ' ') = '' THEN 'empty'
    WHEN lower(trim(parts[1], ' ')) = 'year' THEN 'header'
    WHEN len(parts) <> 13 THEN 'field_count'
    WHEN NOT list_bool_and(list_transform(parts, lambda p: coalesce(
         regexp_full_match(trim(p, ' '), '{DECIMAL_RE}')
         AND isfinite(TRY_CAST(trim(p, ' ') AS DOUBLE)), false))) THEN 'not_numeric'
    ELSE 'accepted' END AS outcome
  FROM track_parts),
points AS (
  SELECT line_id, file_name, line_no, TRY_CAST(trim(parts[1], ' ') AS DOUBLE) AS label,
         list_transform(parts[2:13], lambda p: TRY_CAST(trim(p, ' ') AS DOUBLE)) AS features
  FROM track_judged WHERE outcome = 'accepted'),
split_points AS (
  SELECT *, ('0x' || substr(md5('52:' || CAST(line_id AS VARCHAR)), 1, 8))::BIGINT
            / 4294967296.0 AS u FROM points),
labelled AS (
  SELECT *, CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split,
         label - (SELECT min(label) FROM points) AS y
  FROM split_points)"""

TRACK_POINTS_SQL = f"WITH {TRACK_CTES} SELECT * FROM points"

LABEL_MIN_SQL = f"""WITH {TRACK_CTES}
SELECT min(label) AS min_label, count(*) AS n_points FROM points"""

LABEL_SHIFT_SQL = f"""WITH {TRACK_CTES}
SELECT line_id, y AS label, features FROM labelled"""

L2_NORMALIZE_SQL = f"""WITH {TRACK_CTES},
norms AS (SELECT *, sqrt(list_sum(list_transform(features, lambda v: v * v))) AS len FROM labelled)
SELECT line_id, y AS label,
       CASE WHEN len > 0 THEN list_transform(features, lambda v: v / len) ELSE features END AS features
FROM norms"""

FEATURE_SLICE_SQL = f"""WITH {TRACK_CTES}
SELECT line_id, label, features[1:5] AS features FROM points"""

POINTS_SPLIT_SQL = f"""WITH {TRACK_CTES} SELECT line_id, u, split FROM labelled"""

SPLIT_COUNTS_SQL = f"""WITH {TRACK_CTES},
names(split) AS (VALUES ('train'), ('validation'), ('test'), ('all')),
counts AS (SELECT split, count(*) AS n FROM labelled GROUP BY split
           UNION ALL SELECT 'all', count(*) FROM labelled)
SELECT names.split, CAST(coalesce(counts.n, 0) AS BIGINT) AS n_rows,
       coalesce(counts.n, 0) / (SELECT nullif(count(*), 0) FROM labelled) AS share
FROM names LEFT JOIN counts USING (split)"""

MEAN_BASELINE_SQL = f"""WITH {TRACK_CTES}
SELECT count(*) FILTER (WHERE split = 'train') AS n_train,
       avg(y) FILTER (WHERE split = 'train') AS baseline FROM labelled"""

YEAR_BASELINE_REPORT_SQL = f"""WITH {TRACK_CTES},
names(split) AS (VALUES ('train'), ('validation'), ('test')),
base AS (SELECT avg(y) AS b FROM labelled WHERE split = 'train')
SELECT names.split, count(l.line_id) AS n_rows, (SELECT b FROM base) AS baseline,
       sqrt(avg((l.y - (SELECT b FROM base)) * (l.y - (SELECT b FROM base)))) AS rmse
FROM names LEFT JOIN labelled l USING (split) GROUP BY names.split"""

BASELINE_RESIDUALS_SQL = f"""WITH {TRACK_CTES},
base AS (SELECT avg(y) AS b FROM labelled WHERE split = 'train'),
test AS (SELECT line_id, y AS actual, (SELECT b FROM base) AS predicted,
                (y - (SELECT b FROM base)) * (y - (SELECT b FROM base)) AS squared_error
         FROM labelled WHERE split = 'test'),
bounds AS (SELECT min(squared_error) AS lo, max(squared_error) AS hi FROM test)
SELECT line_id, actual, predicted, squared_error,
       CASE WHEN hi = lo THEN 0.0 ELSE (squared_error - lo) / (hi - lo) END AS intensity
FROM test, bounds"""

FEATURE_MINMAX_SQL = f"""WITH {TRACK_CTES},
cells AS (SELECT line_id, label, j, features[j] AS v FROM points, range(1, 13) t(j)),
bounds AS (SELECT j, min(v) AS lo, max(v) AS hi FROM cells GROUP BY j)
SELECT line_id, any_value(label) AS label,
       list(CASE WHEN hi = lo THEN 0.0 ELSE (v - lo) / (hi - lo) END ORDER BY j) AS features
FROM cells JOIN bounds USING (j) GROUP BY line_id"""

FEATURE_CELLS_SQL = f"""WITH {TRACK_CTES},
cells AS (SELECT line_id, CAST(j AS INTEGER) AS feature, features[j] AS value
          FROM points, range(1, 3) t(j)),
bounds AS (SELECT min(value) AS lo, max(value) AS hi FROM cells)
SELECT line_id, feature, value,
       CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS intensity
FROM cells, bounds"""

LINEAR_PREDICT_SQL = f"""WITH {TRACK_CTES}
SELECT line_id, label,
       list_sum(list_transform(range(1, 13), lambda j: j * features[j])) AS prediction
FROM points"""

GRADIENT_SUM_SQL = f"""WITH {TRACK_CTES},
unit AS (SELECT y, CASE WHEN len > 0 THEN list_transform(features, lambda v: v / len)
                        ELSE features END AS x
         FROM (SELECT *, sqrt(list_sum(list_transform(features, lambda v: v * v))) AS len
               FROM labelled WHERE split = 'train')),
resid AS (SELECT x, list_sum(x) - y AS r FROM unit)
SELECT CAST(j AS INTEGER) AS feature, sum(r * x[j]) AS gradient
FROM resid, range(1, 13) t(j) GROUP BY j"""

TOP_LINES_SQL = f"""WITH {_kept('track_lines')},
ranked AS (SELECT line, row_number() OVER (ORDER BY line DESC) AS rank
           FROM track_lines_kept WHERE line IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, line FROM ranked WHERE rank <= 40"""

POINTS_PREVIEW_SQL = f"""WITH {TRACK_CTES},
ranked AS (SELECT *, row_number() OVER (ORDER BY line_id) AS rank FROM points)
SELECT CAST(rank AS INTEGER) AS rank, line_id, label, features FROM ranked WHERE rank <= 40"""

YEAR_DISTRIBUTION_SQL = f"""WITH {TRACK_CTES}
SELECT label AS year, count(*) AS n_points, count(*) / (SELECT count(*) FROM points) AS share
FROM points GROUP BY label"""

FEATURE_STATS_SQL = f"""WITH {TRACK_CTES},
cells AS (SELECT j, features[j] AS v FROM points, range(1, 13) t(j))
SELECT CAST(j AS INTEGER) AS feature, count(v) AS n, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value, stddev_samp(v) AS stddev
FROM cells GROUP BY j"""

# ------------------------------------------------------------------ catalog

CATALOG_CTES = _kept("catalog_lines") + """,
catalog_fields AS (
  SELECT *, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                          THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS v
  FROM catalog_lines_kept),
catalog_judged AS (
  SELECT *, CASE
    WHEN line IS NULL OR trim(line, ' ') = '' THEN 'empty'
    WHEN len(v) <> 5 THEN 'field_count'
    WHEN v[1] = 'id' THEN 'header'
    WHEN v[1] = '' THEN 'no_id'
    WHEN v[2] = '' THEN 'no_title'
    ELSE 'accepted' END AS outcome
  FROM catalog_fields),
records AS (
  SELECT line_id, source, file_name, line_no, v[1] AS doc_id,
         v[2] || ' ' || v[3] || ' ' || v[4] AS text
  FROM catalog_judged WHERE outcome = 'accepted'),
stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL),
record_tokens AS (
  SELECT r.doc_id, r.line_id, t.token, t.pos
  FROM records r, unnest(list_filter(regexp_split_to_array(lower(r.text), '[^A-Za-z0-9_]+'),
                                     lambda s: s <> ''))
       WITH ORDINALITY AS t(token, pos)),
kept_tokens AS (SELECT * FROM record_tokens WHERE token NOT IN (SELECT word FROM stop)),
tf AS (SELECT doc_id, token, count(*) AS tf FROM kept_tokens GROUP BY doc_id, token),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
n_docs AS (SELECT count(DISTINCT doc_id) AS n FROM records)"""

CATALOG_RECORDS_SQL = f"WITH {CATALOG_CTES} SELECT * FROM records"

TERM_FREQUENCY_SQL = f"WITH {CATALOG_CTES} SELECT doc_id, token, tf FROM tf"

DOCUMENT_FREQUENCY_SQL = f"WITH {CATALOG_CTES} SELECT token, df FROM df"

IDF_SQL = f"""WITH {CATALOG_CTES}
SELECT token, df, (SELECT n FROM n_docs) / df AS idf FROM df"""

CATALOG_TFIDF_SQL = f"""WITH {CATALOG_CTES}
SELECT doc_id, token, tf, df, (SELECT n FROM n_docs) / df AS idf,
       tf * ((SELECT n FROM n_docs) / df) AS tfidf
FROM tf JOIN df USING (token)"""

CATALOG_ID_OVERLAP_SQL = f"""WITH {CATALOG_CTES},
both_feeds AS (SELECT doc_id FROM records WHERE source = 'shop'
               INTERSECT SELECT doc_id FROM records WHERE source = 'market'),
feed_tf AS (
  SELECT r.source, k.doc_id, k.token, count(*) AS tf
  FROM kept_tokens k JOIN records r USING (line_id, doc_id) GROUP BY ALL),
weights AS (
  SELECT source, doc_id, token, tf * ((SELECT n FROM n_docs) / df) AS w
  FROM feed_tf JOIN df USING (token) JOIN both_feeds USING (doc_id)),
norms AS (SELECT source, doc_id, sqrt(sum(w * w)) AS norm FROM weights GROUP BY ALL),
dots AS (
  SELECT a.doc_id, sum(a.w * b.w) AS dot
  FROM weights a JOIN weights b ON a.doc_id = b.doc_id AND a.token = b.token
   AND a.source = 'shop' AND b.source = 'market' GROUP BY a.doc_id)
SELECT p.doc_id, CASE WHEN s.norm > 0 AND m.norm > 0 THEN coalesce(dot, 0) / (s.norm * m.norm) END AS similarity
FROM both_feeds p
LEFT JOIN norms s ON s.doc_id = p.doc_id AND s.source = 'shop'
LEFT JOIN norms m ON m.doc_id = p.doc_id AND m.source = 'market'
LEFT JOIN dots d ON d.doc_id = p.doc_id"""

DOCUMENT_COUNT_SQL = f"""WITH {CATALOG_CTES}
SELECT (SELECT n FROM n_docs) AS n_docs,
       (SELECT count(DISTINCT doc_id) FROM kept_tokens) AS n_with_tokens,
       (SELECT count(*) FROM records) AS n_records"""

TOP_TOKENS_SQL = f"""WITH {CATALOG_CTES},
per AS (SELECT token, sum(tf) AS n_occurrences, count(*) AS df FROM tf GROUP BY token),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_occurrences DESC, token) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, token, CAST(n_occurrences AS BIGINT) AS n_occurrences, df
FROM ranked WHERE rank <= 50"""

TFIDF_TOP_TERMS_SQL = f"""WITH {CATALOG_CTES},
w AS (SELECT doc_id, token, tf * ((SELECT n FROM n_docs) / df) AS tfidf FROM tf JOIN df USING (token)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, token) AS rank FROM w)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, token, tfidf FROM ranked WHERE rank <= 5"""

VOCABULARY_STATS_SQL = f"""WITH {CATALOG_CTES},
raw_tf AS (SELECT doc_id, token, count(*) AS tf FROM record_tokens GROUP BY doc_id, token)
SELECT 'raw' AS stage, (SELECT n FROM n_docs) AS n_docs, CAST(coalesce(sum(tf), 0) AS BIGINT) AS n_tokens,
       count(DISTINCT token) AS n_distinct, count(*) AS n_pairs FROM raw_tf
UNION ALL
SELECT 'filtered', (SELECT n FROM n_docs), CAST(coalesce(sum(tf), 0) AS BIGINT), count(DISTINCT token),
       count(*) FROM tf"""

IDF_HISTOGRAM_SQL = f"""WITH {CATALOG_CTES},
v AS (SELECT (SELECT n FROM n_docs) / df AS idf FROM df),
b0 AS (SELECT min(idf) AS lo0, max(idf) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
binned AS (SELECT CAST(least(floor((idf - lo) / (hi - lo) * 50), 49) AS INTEGER) AS bin
           FROM v, b),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, 50))
SELECT bins.bin, lo + bins.bin * (hi - lo) / 50 AS lower, lo + (bins.bin + 1) * (hi - lo) / 50 AS upper,
       count(binned.bin) AS n_tokens
FROM bins CROSS JOIN b LEFT JOIN binned ON binned.bin = bins.bin
GROUP BY bins.bin, lo, hi"""

CATALOG_PARSE_COUNTS_SQL = f"""WITH {CATALOG_CTES},
greedy AS (
  SELECT source, regexp_extract(replace(line, '"', ''), '^(.+),(.+),(.*),(.*),(.*)', 1) AS g1,
         regexp_matches(replace(line, '"', ''), '^(.+),(.+),(.*),(.*),(.*)') AS m
  FROM catalog_lines_kept)
SELECT s.source, s.n_lines, coalesce(r.n_records, 0) AS n_records,
       coalesce(g.n_greedy, 0) AS n_records_greedy, coalesce(r.n_doc_ids, 0) AS n_doc_ids
FROM (SELECT source, count(*) AS n_lines FROM catalog_lines_kept GROUP BY source) s
LEFT JOIN (SELECT source, count(*) AS n_records, count(DISTINCT doc_id) AS n_doc_ids
           FROM records GROUP BY source) r USING (source)
LEFT JOIN (SELECT source, count(*) AS n_greedy FROM greedy WHERE m AND g1 <> 'id'
           GROUP BY source) g USING (source)"""

# ------------------------------------------------------------------ accounts

ACCOUNT_CTES = _kept("account_lines") + f""",
account_parts AS (SELECT *, string_split(line, ',') AS parts FROM account_lines_kept),
account_judged AS (
  SELECT *, CASE
    WHEN line IS NULL OR trim(line, ' ') = '' OR parts[1] IN ('', 'ID', 'X1') THEN 'skipped'
    WHEN len(parts) <> 25 THEN 'field_count'
    WHEN NOT regexp_full_match(trim(parts[1], ' '), '[+-]?[0-9]+')
         OR TRY_CAST(trim(parts[1], ' ') AS BIGINT) IS NULL THEN 'bad_id'
    WHEN NOT list_bool_and(list_transform(parts[3:25], lambda p: coalesce(
         regexp_full_match(trim(p, ' '), '{DECIMAL_RE}')
         AND isfinite(TRY_CAST(trim(p, ' ') AS DOUBLE)), false))) THEN 'not_numeric'
    ELSE 'accepted' END AS outcome
  FROM account_parts),
account_values AS (
  SELECT line_id, file_name, line_no,
         TRY_CAST(regexp_extract(file_name, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE)
           AS export_date,
         TRY_CAST(trim(parts[1], ' ') AS BIGINT) AS account_id,
         list_transform(parts[3:25], lambda p: TRY_CAST(trim(p, ' ') AS DOUBLE)) AS v
  FROM account_judged WHERE outcome = 'accepted'),
features AS (
  SELECT line_id, account_id, export_date, v[1] AS attr_1, v[2] AS attr_2, v[3] AS attr_3,
         v[4] AS attr_4,
         (abs(v[5]) + abs(v[6]) + abs(v[7]) + abs(v[8]) + abs(v[9]) + abs(v[10])) / 6.0 AS delay,
         abs((v[11] + v[12] + v[13] + v[14] + v[15] + v[16]) / 6.0) AS bill,
         (v[17] + v[18] + v[19] + v[20] + v[21] + v[22]) / 6.0 AS paid,
         v[23] AS label
  FROM account_values),
account_table AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id
                                 ORDER BY export_date DESC, line_id DESC) AS rn
    FROM features) WHERE rn = 1),
account_split AS (
  SELECT *, ('0x' || substr(md5('0:' || CAST(account_id AS VARCHAR)), 1, 8))::BIGINT
            / 4294967296.0 AS u FROM account_table)"""

PAYMENT_FEATURES_SQL = f"""WITH {ACCOUNT_CTES}
SELECT line_id, account_id, attr_1, attr_2, attr_3, attr_4, delay, bill, paid, label
FROM features"""

ACCOUNT_FEATURE_TABLE_SQL = f"""WITH {ACCOUNT_CTES}
SELECT account_id, export_date, line_id, attr_1, attr_2, attr_3, attr_4, delay, bill, paid, label
FROM account_table"""

ACCOUNT_SPLIT_SQL = f"""WITH {ACCOUNT_CTES}
SELECT account_id, u, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS split FROM account_split"""

LABEL_INDEX_SQL = f"""WITH {ACCOUNT_CTES},
counts AS (SELECT label, count(*) AS n_accounts FROM account_table GROUP BY label)
SELECT label, n_accounts,
       CAST(row_number() OVER (ORDER BY n_accounts DESC, CAST(label AS VARCHAR)) - 1 AS INTEGER)
         AS class_index
FROM counts"""

MAJORITY_CLASS_ERROR_SQL = f"""WITH {ACCOUNT_CTES},
s AS (SELECT *, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS split FROM account_split),
maj AS (SELECT label FROM s WHERE split = 'train' GROUP BY label
        ORDER BY count(*) DESC, label LIMIT 1)
SELECT (SELECT label FROM maj) AS majority_label,
       count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test,
       avg(CASE WHEN label = (SELECT label FROM maj) THEN 0.0 ELSE 1.0 END)
         FILTER (WHERE split = 'test') AS test_error
FROM s"""

ACCOUNT_LABEL_PROFILE_SQL = f"""WITH {ACCOUNT_CTES}
SELECT label, count(*) AS n_accounts, count(*) / (SELECT count(*) FROM account_table) AS share,
       avg(delay) AS mean_delay, avg(bill) AS mean_bill, avg(paid) AS mean_paid
FROM account_table GROUP BY label"""

INGEST_REJECT_REPORT_SQL = f"""WITH {TRACK_CTES}, {CATALOG_CTES}, {ACCOUNT_CTES},
outcomes AS (
  SELECT 'track_lines' AS table_name, outcome FROM track_judged
  UNION ALL SELECT 'catalog_lines', outcome FROM catalog_judged
  UNION ALL SELECT 'account_lines', outcome FROM account_judged),
dups AS (
  SELECT 'track_lines' AS table_name, (SELECT count(*) FROM track_lines)
         - (SELECT count(*) FROM track_lines_kept) AS n
  UNION ALL SELECT 'catalog_lines', (SELECT count(*) FROM catalog_lines)
         - (SELECT count(*) FROM catalog_lines_kept)
  UNION ALL SELECT 'account_lines', (SELECT count(*) FROM account_lines)
         - (SELECT count(*) FROM account_lines_kept))
SELECT table_name, outcome, count(*) AS n_lines FROM outcomes GROUP BY ALL
UNION ALL
SELECT table_name, 'duplicate', n FROM dups WHERE n > 0"""

DOCUMENTS_TFIDF_SQL = """WITH
toks AS (
  SELECT d.doc_id, t.token
  FROM documents d, unnest(list_filter(regexp_split_to_array(lower(coalesce(d.text, '')),
                                                             '[^A-Za-z0-9_]+'),
                                       lambda s: s <> '')) AS t(token)),
kept AS (SELECT * FROM toks WHERE token NOT IN
         ('the', 'a', 'is', 'to', 'of', 'and', 'in', 'that', 'it', 'for')),
tf AS (SELECT doc_id, token, count(*) AS tf FROM kept GROUP BY doc_id, token),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
n AS (SELECT count(DISTINCT doc_id) AS n FROM documents)
SELECT doc_id, token, tf, df, (SELECT n FROM n) / df AS idf, tf * ((SELECT n FROM n) / df) AS tfidf
FROM tf JOIN df USING (token)"""


TRACK_QUARANTINE_SQL = f"""WITH {TRACK_CTES}
SELECT line_id, file_name, line_no, line, outcome AS reason FROM track_judged
WHERE outcome <> 'accepted'"""

CATALOG_QUARANTINE_SQL = f"""WITH {CATALOG_CTES}
SELECT line_id, source, file_name, line_no, line, outcome AS reason FROM catalog_judged
WHERE outcome <> 'accepted'"""

STOPWORD_INGEST_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

CATALOG_GREEDY_SQL = f"""WITH {_kept('catalog_lines')},
s AS (SELECT line_id, source, replace(line, '"', '') AS t FROM catalog_lines_kept
      WHERE line IS NOT NULL),
m AS (SELECT line_id, source,
             regexp_extract(t, '^(.+),(.+),(.*),(.*),(.*)', ['a', 'b', 'c', 'd', 'e']) AS g
      FROM s WHERE regexp_matches(t, '^(.+),(.+),(.*),(.*),(.*)'))
SELECT line_id, source, g.a AS doc_id, g.b || ' ' || g.c || ' ' || g.d AS text FROM m
WHERE g.a <> 'id'"""

TOKENIZE_SQL = f"""WITH {CATALOG_CTES}
SELECT line_id, source, doc_id,
       list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda s: s <> '') AS tokens
FROM records"""

TOKENIZE_UNICODE_SQL = f"""WITH {CATALOG_CTES}
SELECT line_id, source, doc_id,
       list_filter(regexp_split_to_array(lower(text), '[^\\p{{L}}\\p{{M}}\\p{{Nd}}\\p{{Pc}}]+'),
                   lambda s: s <> '') AS tokens
FROM records"""

_KEPT_LISTS = """kept_lists AS (
  SELECT r.line_id, r.source, r.file_name, r.line_no, r.doc_id,
         coalesce(list(k.token ORDER BY k.pos) FILTER (WHERE k.token IS NOT NULL), []) AS tokens,
         count(t.token) - count(k.token) AS n_removed
  FROM records r
  LEFT JOIN record_tokens t ON t.line_id = r.line_id
  LEFT JOIN kept_tokens k ON k.line_id = t.line_id AND k.pos = t.pos
  GROUP BY r.line_id, r.source, r.file_name, r.line_no, r.doc_id)"""

STOPWORD_REMOVE_SQL = f"""WITH {CATALOG_CTES}, {_KEPT_LISTS}
SELECT line_id, doc_id, tokens, CAST(n_removed AS INTEGER) AS n_removed FROM kept_lists"""

CORPUS_UNION_SQL = f"""WITH {CATALOG_CTES}, {_KEPT_LISTS}
SELECT source, line_id, doc_id, tokens FROM kept_lists"""

CORPUS_MERGE_SQL = f"""WITH {CATALOG_CTES}, {_KEPT_LISTS}
SELECT doc_id, count(*) AS n_records,
       flatten(list(tokens ORDER BY source, file_name, line_no)) AS tokens
FROM kept_lists GROUP BY doc_id"""

ACCOUNT_INGEST_SQL = f"""WITH {ACCOUNT_CTES}
SELECT line_id, file_name, line_no, export_date, account_id,
       v[1] AS attr_1, v[2] AS attr_2, v[3] AS attr_3, v[4] AS attr_4,
       v[5] AS delay_1, v[6] AS delay_2, v[7] AS delay_3, v[8] AS delay_4, v[9] AS delay_5,
       v[10] AS delay_6, v[11] AS bill_1, v[12] AS bill_2, v[13] AS bill_3, v[14] AS bill_4,
       v[15] AS bill_5, v[16] AS bill_6, v[17] AS paid_1, v[18] AS paid_2, v[19] AS paid_3,
       v[20] AS paid_4, v[21] AS paid_5, v[22] AS paid_6, v[23] AS label
FROM account_values"""

ACCOUNT_QUARANTINE_SQL = f"""WITH {ACCOUNT_CTES}
SELECT line_id, file_name, line_no, line, outcome AS reason FROM account_judged
WHERE outcome NOT IN ('accepted', 'skipped')"""

FEATURE_ASSEMBLE_SQL = f"""WITH {ACCOUNT_CTES}
SELECT account_id, label, [attr_1, attr_2, attr_3, attr_4, delay, bill, paid] AS features
FROM account_table"""


NB_CTES = f"""{ACCOUNT_CTES},
nb_rows AS (
  SELECT account_id, label, [attr_1, attr_2, attr_3, attr_4, delay, bill, paid] AS x,
         CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS split
  FROM account_split),
classes AS (
  SELECT label, row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS c
  FROM account_table GROUP BY label),
train_n AS (SELECT count(*) AS n FROM nb_rows WHERE split = 'train'),
k AS (SELECT count(*) AS k FROM classes),
class_sums AS (
  SELECT cl.label, cl.c, count(r.account_id) AS n_c, j,
         coalesce(sum(r.x[j]), 0) AS s_cj
  FROM classes cl CROSS JOIN range(1, 8) t(j)
  LEFT JOIN nb_rows r ON r.label = cl.label AND r.split = 'train'
  GROUP BY cl.label, cl.c, j),
params AS (
  SELECT label, c, CAST(j AS INTEGER) AS feature,
         (n_c + 1.0) / ((SELECT n FROM train_n) + (SELECT k FROM k)) AS prior,
         (s_cj + 1.0) / (sum(s_cj) OVER (PARTITION BY label) + 7) AS theta
  FROM class_sums)"""

NAIVE_BAYES_PARAMS_SQL = f"""WITH {NB_CTES}
SELECT label, feature, prior, theta FROM params"""

NAIVE_BAYES_SQL = f"""WITH {NB_CTES},
scores AS (
  SELECT r.account_id, r.label, p.c, p.label AS class_label,
         ln(any_value(p.prior)) + sum(r.x[p.feature] * ln(p.theta)) AS score
  FROM nb_rows r CROSS JOIN params p
  WHERE r.split = 'test'
  GROUP BY r.account_id, r.label, p.c, p.label),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY score DESC, c) AS rk FROM scores)
SELECT account_id, label, class_label AS prediction FROM ranked WHERE rk = 1"""


FEATURE_INDEX_SQL = f"""WITH {ACCOUNT_CTES},
cells AS (SELECT j AS feature, x[j] AS value
          FROM (SELECT [attr_1, attr_2, attr_3, attr_4, delay, bill, paid] AS x FROM account_table),
               range(1, 8) t(j)),
d AS (SELECT DISTINCT feature, value FROM cells),
cat AS (SELECT feature FROM d GROUP BY feature HAVING count(*) <= 4)
SELECT CAST(feature AS INTEGER) AS feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value <> 0, value) - 1 AS INTEGER)
         AS category
FROM d JOIN cat USING (feature)"""

TFIDF_MAP_SQL = f"""WITH {CATALOG_CTES},
w AS (SELECT doc_id, token, tf * ((SELECT n FROM n_docs) / df) AS tfidf
      FROM tf JOIN df USING (token)),
docs AS (SELECT DISTINCT doc_id FROM records)
SELECT docs.doc_id, CAST(count(w.token) AS INTEGER) AS n_terms,
       map_from_entries(coalesce(list(struct_pack(k := w.token, v := w.tfidf))
                                 FILTER (WHERE w.token IS NOT NULL), [])) AS weights
FROM docs LEFT JOIN w USING (doc_id) GROUP BY docs.doc_id"""


def _descent_ctes(k: int, name: str) -> str:
    """CTEs ``{name}_unit`` (shifted label, first k unit-scaled features of every
    point) and ``{name}`` (weights after each of 50 full-batch steps, with the
    training RMSE before the step), one weight column per feature."""
    xs = ", ".join(f"CASE WHEN len > 0 THEN features[{j}] / len ELSE features[{j}] END AS x{j}"
                   for j in range(1, k + 1))
    dot_u = " + ".join(f"it.w{j} * u.x{j}" for j in range(1, k + 1))
    zeros = ", ".join(f"CAST(0 AS DOUBLE) AS w{j}" for j in range(1, k + 1))
    steps = ", ".join(
        f"it.w{j} - sum(({dot_u} - u.y) * u.x{j}) / (count(*) * sqrt(it.i + 1)) AS w{j}"
        for j in range(1, k + 1))
    keys = ", ".join(f"it.w{j}" for j in range(1, k + 1))
    return f"""{name}_unit AS (
  SELECT line_id, split, y, {xs}
  FROM (SELECT *, sqrt(list_sum(list_transform(features, lambda v: v * v))) AS len FROM labelled)),
{name}(i, {", ".join(f"w{j}" for j in range(1, k + 1))}, rmse_before) AS (
  SELECT 0, {zeros}, CAST(NULL AS DOUBLE)
  UNION ALL
  SELECT it.i + 1, {steps}, sqrt(avg((u.y - ({dot_u})) * (u.y - ({dot_u}))))
  FROM {name} it, {name}_unit u
  WHERE it.i < 50 AND u.split = 'train'
  GROUP BY it.i, {keys})"""


def _final_prediction(k: int, name: str) -> str:
    return " + ".join(f"f.w{j} * u.x{j}" for j in range(1, k + 1))


LINEAR_FIT_SQL = f"""WITH RECURSIVE {TRACK_CTES}, {_descent_ctes(12, "gd")}
SELECT CAST(j AS INTEGER) AS feature,
       [{", ".join(f"w{j}" for j in range(1, 13))}][j] AS weight
FROM gd, range(1, 13) t(j) WHERE gd.i = 50"""

TRAINING_CURVE_SQL = f"""WITH RECURSIVE {TRACK_CTES}, {_descent_ctes(12, "gd")}
SELECT CAST(i - 1 AS INTEGER) AS iteration, rmse_before AS rmse,
       CASE WHEN rmse_before > 0 THEN ln(rmse_before) END AS log_rmse
FROM gd WHERE i >= 1"""

YEAR_REGRESSION_REPORT_SQL = f"""WITH RECURSIVE {TRACK_CTES}, {_descent_ctes(12, "gd")},
names(split) AS (VALUES ('train'), ('validation'), ('test')),
scored AS (SELECT u.split, u.y - ({_final_prediction(12, "gd")}) AS r
           FROM gd_unit u, (SELECT * FROM gd WHERE i = 50) f)
SELECT names.split, count(scored.r) AS n_rows, sqrt(avg(scored.r * scored.r)) AS rmse
FROM names LEFT JOIN scored USING (split) GROUP BY names.split"""

REGRESSION_RESIDUALS_SQL = f"""WITH RECURSIVE {TRACK_CTES}, {_descent_ctes(12, "gd")}
SELECT u.line_id, u.y AS actual, {_final_prediction(12, "gd")} AS predicted,
       (u.y - ({_final_prediction(12, "gd")})) * (u.y - ({_final_prediction(12, "gd")}))
         AS squared_error
FROM gd_unit u, (SELECT * FROM gd WHERE i = 50) f WHERE u.split = 'test'"""

REGRESSION_BY_WIDTH_SQL = f"""WITH RECURSIVE {TRACK_CTES}, {_descent_ctes(2, "gd2")},
{_descent_ctes(5, "gd5")}, {_descent_ctes(12, "gd12")},
names(split) AS (VALUES ('train'), ('validation'), ('test')),
scored AS (
  SELECT 2 AS width, u.split, u.y - ({_final_prediction(2, "gd2")}) AS r
  FROM gd2_unit u, (SELECT * FROM gd2 WHERE i = 50) f
  UNION ALL
  SELECT 5, u.split, u.y - ({_final_prediction(5, "gd5")})
  FROM gd5_unit u, (SELECT * FROM gd5 WHERE i = 50) f
  UNION ALL
  SELECT 12, u.split, u.y - ({_final_prediction(12, "gd12")})
  FROM gd12_unit u, (SELECT * FROM gd12 WHERE i = 50) f),
grid AS (SELECT w.width, names.split FROM (VALUES (2), (5), (12)) w(width), names)
SELECT CAST(grid.width AS INTEGER) AS width, grid.split, count(scored.r) AS n_rows,
       sqrt(avg(scored.r * scored.r)) AS rmse
FROM grid LEFT JOIN scored ON scored.width = grid.width AND scored.split = grid.split
GROUP BY grid.width, grid.split"""


# ------------------------------------------------------------------ history

ACCOUNT_AS_OF_SQL = f"""WITH {ACCOUNT_CTES},
dates AS (SELECT make_date(2026, CAST(m AS INTEGER), 1) AS as_of FROM range(2, 10) t(m)),
known AS (
  SELECT as_of, f.*, row_number() OVER (PARTITION BY as_of, account_id
                                        ORDER BY export_date DESC, f.line_id DESC) AS rn
  FROM features f JOIN account_lines_kept k USING (line_id)
  JOIN dates ON k.landed_at < CAST(as_of AS TIMESTAMP))
SELECT as_of, account_id, export_date, line_id, attr_1, attr_2, attr_3, attr_4, delay, bill, paid, label
FROM known WHERE rn = 1"""

DELAY_TRANSITIONS_SQL = f"""WITH {ACCOUNT_CTES},
stated AS (
  SELECT account_id, year(export_date) * 12 + month(export_date) - k AS month, v[4 + k] AS delay,
         row_number() OVER (PARTITION BY account_id, year(export_date) * 12 + month(export_date) - k
                            ORDER BY export_date DESC, line_id DESC) AS rn
  FROM account_values, range(1, 7) t(k) WHERE export_date IS NOT NULL),
states AS (SELECT account_id, month, delay FROM stated WHERE rn = 1),
moves AS (SELECT a.delay AS from_delay, b.delay AS to_delay, count(*) AS n_moves
          FROM states a JOIN states b ON a.account_id = b.account_id AND b.month = a.month + 1
          GROUP BY a.delay, b.delay)
SELECT from_delay, to_delay, n_moves, n_moves / sum(n_moves) OVER (PARTITION BY from_delay) AS share FROM moves"""

CATALOG_HISTORY_SQL = f"""WITH {CATALOG_CTES},
dated AS (SELECT *, TRY_CAST(regexp_extract(file_name, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS day
          FROM records),
daily AS (
  SELECT source, doc_id, day, arg_max(text, line_id) AS text FROM dated WHERE day IS NOT NULL
  GROUP BY source, doc_id, day),
compared AS (SELECT *, lag(text) OVER (PARTITION BY source, doc_id ORDER BY day) AS before FROM daily),
versions AS (SELECT * FROM compared WHERE before IS NULL OR before <> text)
SELECT source, doc_id, CAST(row_number() OVER w AS INTEGER) AS version, text, day AS valid_from,
       lead(day) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY source, doc_id ORDER BY day)"""

CATALOG_PHRASES_SQL = f"""WITH {CATALOG_CTES},
words AS ({TOKENIZE_UNICODE_SQL.split(CATALOG_CTES)[1]}),
pairs AS (
  SELECT tokens[i] AS first, tokens[i + 1] AS second FROM words, range(1, 100000) t(i)
  WHERE i < len(tokens) AND tokens[i] NOT IN (SELECT word FROM stop) AND tokens[i + 1] NOT IN (SELECT word FROM stop)),
counts AS (SELECT first, second, count(*) AS n FROM pairs GROUP BY first, second),
margins AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY first) AS DOUBLE) AS r, CAST(sum(n) OVER (PARTITION BY second) AS DOUBLE) AS c,
         CAST(sum(n) OVER () AS DOUBLE) AS t
  FROM counts),
scored AS (
  SELECT first, second, n, r * c / t AS expected, 2 * list_sum(list_transform(
    [[n, r * c / t], [r - n, r * (t - c) / t], [c - n, (t - r) * c / t], [t - r - c + n, (t - r) * (t - c) / t]],
    lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END)) AS score
  FROM margins)
SELECT first, second, n, score FROM scored WHERE n >= 5 AND n > expected AND score >= 10.83"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {
        "account_as_of": ACCOUNT_AS_OF_SQL,
        "delay_transitions": DELAY_TRANSITIONS_SQL,
        "catalog_history": CATALOG_HISTORY_SQL,
        "catalog_phrases": CATALOG_PHRASES_SQL,
        "track_ingest": TRACK_POINTS_SQL,
        "label_min": LABEL_MIN_SQL,
        "label_shift": LABEL_SHIFT_SQL,
        "l2_normalize": L2_NORMALIZE_SQL,
        "feature_slice": FEATURE_SLICE_SQL,
        "points_split": POINTS_SPLIT_SQL,
        "split_counts": SPLIT_COUNTS_SQL,
        "mean_baseline": MEAN_BASELINE_SQL,
        "year_baseline_report": YEAR_BASELINE_REPORT_SQL,
        "baseline_residuals": BASELINE_RESIDUALS_SQL,
        "feature_minmax": FEATURE_MINMAX_SQL,
        "feature_cells": FEATURE_CELLS_SQL,
        "linear_predict": LINEAR_PREDICT_SQL,
        "gradient_sum": GRADIENT_SUM_SQL,
        "top_lines": TOP_LINES_SQL,
        "points_preview": POINTS_PREVIEW_SQL,
        "year_distribution": YEAR_DISTRIBUTION_SQL,
        "feature_stats": FEATURE_STATS_SQL,
        "catalog_ingest": CATALOG_RECORDS_SQL,
        "term_frequency": TERM_FREQUENCY_SQL,
        "document_frequency": DOCUMENT_FREQUENCY_SQL,
        "idf": IDF_SQL,
        "catalog_tfidf": CATALOG_TFIDF_SQL,
        "catalog_id_overlap": CATALOG_ID_OVERLAP_SQL,
        "document_count": DOCUMENT_COUNT_SQL,
        "top_tokens": TOP_TOKENS_SQL,
        "tfidf_top_terms": TFIDF_TOP_TERMS_SQL,
        "catalog_parse_counts": CATALOG_PARSE_COUNTS_SQL,
        "vocabulary_stats": VOCABULARY_STATS_SQL,
        "idf_histogram": IDF_HISTOGRAM_SQL,
        "payment_features": PAYMENT_FEATURES_SQL,
        "account_feature_table": ACCOUNT_FEATURE_TABLE_SQL,
        "account_split": ACCOUNT_SPLIT_SQL,
        "label_index": LABEL_INDEX_SQL,
        "majority_class_error": MAJORITY_CLASS_ERROR_SQL,
        "account_label_profile": ACCOUNT_LABEL_PROFILE_SQL,
        "ingest_reject_report": INGEST_REJECT_REPORT_SQL,
        "documents_tfidf": DOCUMENTS_TFIDF_SQL,
        "track_quarantine": TRACK_QUARANTINE_SQL,
        "catalog_quarantine": CATALOG_QUARANTINE_SQL,
        "account_quarantine": ACCOUNT_QUARANTINE_SQL,
        "stopword_ingest": STOPWORD_INGEST_SQL,
        "catalog_ingest_greedy": CATALOG_GREEDY_SQL,
        "tokenize": TOKENIZE_SQL,
        "tokenize_unicode": TOKENIZE_UNICODE_SQL,
        "stopword_remove": STOPWORD_REMOVE_SQL,
        "corpus_union": CORPUS_UNION_SQL,
        "corpus_merge": CORPUS_MERGE_SQL,
        "account_ingest": ACCOUNT_INGEST_SQL,
        "account_feature_merge": ACCOUNT_FEATURE_TABLE_SQL,
        "feature_assemble": FEATURE_ASSEMBLE_SQL,
        "naive_bayes_params": NAIVE_BAYES_PARAMS_SQL,
        "naive_bayes": NAIVE_BAYES_SQL,
        "feature_index": FEATURE_INDEX_SQL,
        "tfidf_map": TFIDF_MAP_SQL,
        "linear_fit": LINEAR_FIT_SQL,
        "training_curve": TRAINING_CURVE_SQL,
        "year_regression_report": YEAR_REGRESSION_REPORT_SQL,
        "regression_residuals": REGRESSION_RESIDUALS_SQL,
        "regression_by_width": REGRESSION_BY_WIDTH_SQL,
    }

"""Expected-result SQL of the score-vector jobs, in DuckDB's dialect."""

_DIV = ("CASE WHEN z[2] = 0 THEN CASE WHEN isnan(z[1]) THEN 'nan'::DOUBLE WHEN z[1] > 0 THEN 'inf'::DOUBLE "
        "WHEN z[1] < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END ELSE z[1] / z[2]::DOUBLE END")

QUOTIENTS_SQL = f"""
SELECT row_id, CASE WHEN logits IS NULL OR divisors IS NULL THEN NULL
       ELSE list_transform(list_zip(logits, divisors), lambda z: {_DIV}) END
       AS quotient
FROM logit_rows
"""

NONFINITE_QUOTIENTS_SQL = f"""
SELECT row_id, CAST(pos - 1 AS INTEGER) AS pos, logits[pos] AS numerator, divisors[pos] AS divisor,
       q.quotient[pos] AS quotient,
       CASE WHEN isnan(q.quotient[pos]) THEN 'nan' WHEN q.quotient[pos] > 0 THEN '+inf' ELSE '-inf' END AS kind
FROM (SELECT l.row_id, l.logits, l.divisors, q.quotient, unnest(generate_series(1, len(q.quotient))) AS pos
      FROM logit_rows l JOIN ({QUOTIENTS_SQL}) q USING (row_id) WHERE q.quotient IS NOT NULL) q
WHERE isnan(q.quotient[pos]) OR isinf(q.quotient[pos])
"""

ROOT_GRAM_SQL = f"""
WITH q AS (SELECT l.group_id, l.row_id, d.quotient FROM logit_rows l JOIN ({QUOTIENTS_SQL}) d USING (row_id)
           WHERE d.quotient IS NOT NULL)
SELECT a.group_id, a.row_id AS row_i, b.row_id AS row_j,
       sqrt(coalesce(list_sum(list_transform(list_zip(a.quotient, b.quotient), lambda z: z[1] * z[2])), 0.0)) AS value
FROM q a JOIN q b ON a.group_id = b.group_id AND len(a.quotient) = len(b.quotient)
"""

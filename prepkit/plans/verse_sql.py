"""Expected-result SQL of the verse corpus jobs, in DuckDB's dialect (RE2 regular expressions)."""

_START = "(?:^|\\n)\\Q=== START OF VERSE TEXT ===\\E\\r?(?:\\n|$)"
_END = "(?:^|\\n)\\Q=== END OF VERSE TEXT ===\\E\\r?(?:\\n|$)"
_WS = "[\\t\\n\\x0B\\f\\r \\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

_AFTER = (f"CASE WHEN regexp_matches(text, '{_START}') THEN regexp_extract(text, '(?s){_START}(.*)', 1) "
          f"ELSE text END")

BOOK_BODIES_SQL = f"""
SELECT book_id, regexp_replace(CASE WHEN regexp_matches(a, '{_END}') THEN regexp_extract(a, '(?s)^(.*?){_END}', 1)
                                     ELSE a END, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS body
FROM (SELECT book_id, {_AFTER} AS a FROM poetry_books) b
"""

SELECTED_BOOKS_SQL = """
SELECT b.book_id, m.title, m.toskip, b.text
FROM poetry_books b
JOIN (SELECT book_id, CAST(coalesce(min(toskip), 0) AS INTEGER) AS toskip, min(title) AS title
      FROM corpus_manifest GROUP BY book_id) m USING (book_id)
"""

BOOK_LINES_SQL = f"""
SELECT book_id, CAST(i - 1 AS INTEGER) AS line_no, regexp_replace(piece, '\\r$', '') AS line
FROM (SELECT s.book_id, s.toskip, unnest(string_split(d.body, chr(10))) AS piece,
             unnest(generate_series(1, len(string_split(d.body, chr(10))))) AS i
      FROM ({SELECTED_BOOKS_SQL}) s JOIN ({BOOK_BODIES_SQL}) d USING (book_id)) x
WHERE i - 1 >= toskip
"""

_VERSE = "(length(line) BETWEEN 1 AND 49 AND NOT regexp_matches(line, '[0-9]') AND upper(line) <> line)"

VERSE_LINES_SQL = f"""
SELECT book_id, line_no, CASE WHEN {_VERSE} THEN line ELSE '' END AS line, {_VERSE} AS kept
FROM ({BOOK_LINES_SQL}) l
"""

CLEANED_LINES_SQL = f"""
SELECT book_id, line_no,
       CASE WHEN {_VERSE} THEN regexp_replace(lower(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g')),
                                              '[^a-z''-]+', ' ', 'g') ELSE '' END AS cleaned
FROM ({BOOK_LINES_SQL}) l
"""

LINE_PAIRS_SQL = f"""
WITH c AS (SELECT book_id, line_no, trim(cleaned) AS t FROM ({CLEANED_LINES_SQL}) x WHERE trim(cleaned) <> '')
SELECT cur.book_id, cur.line_no, prev.t AS inputs, cur.t AS targets
FROM c cur JOIN c prev ON prev.book_id = cur.book_id AND prev.line_no = cur.line_no - 1
"""

_SHARD = ("CAST(('0x' || substr(md5('line_pair_shard' || chr(31) || CAST(book_id AS VARCHAR) || chr(31) "
          "|| CAST(line_no AS VARCHAR)), 1, 15))::BIGINT % 100 AS INTEGER)")

SHARDED_PAIRS_SQL = f"""
SELECT book_id, line_no, inputs, targets, shard, CASE WHEN shard < 90 THEN 'train' ELSE 'eval' END AS split
FROM (SELECT *, {_SHARD} AS shard FROM ({LINE_PAIRS_SQL}) p) s
"""

PAIR_SHARDS_SQL = f"SELECT book_id, line_no, shard, split FROM ({SHARDED_PAIRS_SQL}) s"

PARALLEL_CORPUS_SQL = f"""
SELECT shard, CAST(row_number() OVER (PARTITION BY shard ORDER BY book_id, line_no) AS BIGINT) AS k, inputs, targets
FROM ({SHARDED_PAIRS_SQL}) s
"""

KEPT_LINE_RANGES_SQL = f"""
WITH k AS (SELECT s.book_id, coalesce(sum(CASE WHEN v.kept THEN 1 ELSE 0 END), 0) AS kept
           FROM ({SELECTED_BOOKS_SQL}) s LEFT JOIN ({VERSE_LINES_SQL}) v USING (book_id) GROUP BY s.book_id)
SELECT book_id, CAST(kept AS BIGINT) AS kept,
       CAST(coalesce(sum(kept) OVER (ORDER BY book_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
         AS start_line,
       CAST(sum(kept) OVER (ORDER BY book_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS end_line
FROM k
"""

ODD_PROMPT_LINES_SQL = "SELECT prompt_id, set_name, line_no, line FROM verse_prompts WHERE line_no % 2 = 1"

NORMALIZED_PROMPTS_SQL = f"""
SELECT prompt_id, regexp_replace(lower(line), '[^a-z'' -]', '', 'g') AS prompt FROM ({ODD_PROMPT_LINES_SQL}) p
"""

"""Expected-result SQL of the source-text jobs, in DuckDB's dialect."""

# Lines of every file: split at LF, one trailing CR removed, no empty piece after a final newline.
FILE_LINES_SQL = """
SELECT file_id, path, CAST(i AS INTEGER) AS line_no, regexp_replace(piece, '\\r$', '') AS line
FROM (SELECT file_id, path, len(parts) AS n, unnest(parts) AS piece, unnest(generate_series(1, len(parts))) AS i
      FROM (SELECT file_id, path, string_split(content, chr(10)) AS parts FROM code_files) f) x
WHERE NOT (i = n AND piece = '')
"""

_LINES = f"SELECT file_id, line_no, line FROM ({FILE_LINES_SQL}) l"

PREFIX_LINES_SQL = f"SELECT * FROM ({_LINES}) l WHERE starts_with(line, 'import')"

CONTAINING_LINES_SQL = f"SELECT * FROM ({_LINES}) l WHERE contains(line, 'import')"

JAVA_IMPORT_LINES_SQL = f"""
SELECT file_id, path, line_no, line FROM ({FILE_LINES_SQL}) l
WHERE regexp_full_match(path, '[^/]*/src/main/java/(?:[^/]*/)*[^/]*\\.java') AND starts_with(line, 'import')
"""

_WS = "[ \\t\\n\\r\\f\\x0B]"

IMPORT_NAMES_SQL = f"""
SELECT file_id, line_no, regexp_replace(substr(line, 7, e - 7), '^{_WS}+|{_WS}+$', '', 'g') AS name
FROM (SELECT *, CASE WHEN strpos(substr(line, 7), ';') = 0 THEN 0 ELSE strpos(substr(line, 7), ';') + 6 END AS e
      FROM ({PREFIX_LINES_SQL}) p) x
WHERE e > 7
"""

IMPORT_PREFIXES_SQL = f"""
SELECT file_id, line_no, prefix FROM (
  SELECT file_id, line_no, name AS prefix FROM ({IMPORT_NAMES_SQL}) a
  UNION ALL
  SELECT file_id, line_no, substr(name, 1, pos - 1) AS prefix
  FROM (SELECT file_id, line_no, name, unnest(generate_series(1, length(name))) AS pos FROM ({IMPORT_NAMES_SQL}) b) c
  WHERE substr(name, pos, 1) = '.' AND NOT starts_with(name, '.')
) u
"""

PREFIX_COUNTS_SQL = f"SELECT prefix, count(*) AS n FROM ({IMPORT_PREFIXES_SQL}) p GROUP BY prefix"

TOP_PREFIXES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, prefix) AS INTEGER) AS rank, prefix, n
FROM ({PREFIX_COUNTS_SQL}) c ORDER BY n DESC, prefix LIMIT 5
"""

PREFIX_COUNT_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, prefix) AS INTEGER) AS line_no, prefix || ',' || n AS line
FROM ({PREFIX_COUNTS_SQL}) c
"""

_JAVA_LINES = f"""
SELECT file_id, line_no, line FROM ({FILE_LINES_SQL}) l
WHERE regexp_full_match(path, '[^/]*/src/main/java/(?:[^/]*/)*[^/]*\\.java')
"""

POPULAR_PACKAGES_SQL = (TOP_PREFIXES_SQL.replace(_LINES, _JAVA_LINES))

"""Reference SQL (DuckDB) for routing, validation and parsing.

Each constant is a complete query over views named ``usage_lines``,
``landing_files`` and ``delivery_slots``.  The tests run them against the
same tables as the Spark operators and compare the results.
"""

NUMERIC_RE = r"[ \t\r]*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\r]*"

# Data lines with direction, fields and validity; shared by every query below.
CHECKED_LINES_CTE = f"""
data_lines AS (
    SELECT path, file_name, line_no, line,
           CASE WHEN string_split(file_name, '_')[3] = 'UL' THEN 'UL' ELSE 'DL' END AS direction,
           string_split(line, ',') AS f
    FROM usage_lines
    WHERE line_no >= 1 AND suffix(file_name, '.csv')
),
checked_lines AS (
    SELECT *, len(f) AS field_count,
           CASE WHEN direction = 'UL'
                THEN len(f) >= 33 AND list_bool_and(list_transform(f[8:], lambda x: regexp_full_match(x, '{NUMERIC_RE}')))
                ELSE len(f) >= 33 AND regexp_full_match(f[6], '{NUMERIC_RE}') AND regexp_full_match(f[7], '{NUMERIC_RE}')
                     AND list_bool_and(list_transform(f[10:], lambda x: regexp_full_match(x, '{NUMERIC_RE}')))
           END AS is_valid
    FROM data_lines
)"""


def _num(index: int) -> str:
    return f"coalesce(TRY_CAST(trim(f[{index + 1}], ' ' || chr(9) || chr(13)) AS DOUBLE), 'nan'::DOUBLE)"


HOURS_SQL = ", ".join(f"{_num(9 + h)} AS MB_USAGE_{h:02d}" for h in range(24))

# Records of both directions with direction-free speed names.
RECORDS_CTE = f"""{CHECKED_LINES_CTE},
records AS (
    SELECT path, line_no, direction, f[1] AS SERVICE_ID, f[2] AS USAGE_DATE,
           CASE WHEN direction = 'UL' THEN {_num(7)} ELSE {_num(5)} END AS PEAK_KBPS,
           CASE WHEN direction = 'UL' THEN {_num(8)} ELSE {_num(6)} END AS OFFPEAK_KBPS,
           {HOURS_SQL}
    FROM checked_lines WHERE is_valid
)"""

ROUTED_LINES_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT direction, path, line_no, line FROM data_lines"""

INVALID_LINES_SQL = f"""WITH {CHECKED_LINES_CTE},
bad AS (
    SELECT path, line_no, min(i - 1) AS bad_field
    FROM (SELECT path, line_no, direction, f, unnest(range(1, len(f) + 1)) AS i FROM checked_lines
          WHERE NOT is_valid AND field_count >= 33)
    WHERE (CASE WHEN direction = 'UL' THEN i - 1 >= 7 ELSE i - 1 IN (5, 6) OR i - 1 >= 9 END)
      AND NOT regexp_full_match(f[i], '{NUMERIC_RE}')
    GROUP BY path, line_no
)
SELECT c.path, c.line_no, c.direction, c.line, CAST(c.field_count AS INTEGER) AS field_count,
       CAST(b.bad_field AS INTEGER) AS bad_field
FROM checked_lines c LEFT JOIN bad b USING (path, line_no)
WHERE NOT c.is_valid"""


def _parsed_sql(direction: str) -> str:
    peak, offpeak = (7, 8) if direction == "UL" else (5, 6)
    return f"""WITH {CHECKED_LINES_CTE}
SELECT path, line_no, f[1] AS SERVICE_ID, f[2] AS USAGE_DATE,
       {_num(peak)} AS PEAK_{direction}_KBPS, {_num(offpeak)} AS OFFPEAK_{direction}_KBPS, {HOURS_SQL}
FROM checked_lines WHERE is_valid AND direction = '{direction}'"""


UPLOAD_RECORDS_SQL = _parsed_sql("UL")
DOWNLOAD_RECORDS_SQL = _parsed_sql("DL")

CSV_FILES_SQL = """SELECT path, delivery_id, file_name, length FROM landing_files WHERE suffix(file_name, '.csv')"""

FILE_DIRECTIONS_SQL = """SELECT path, file_name,
       CASE WHEN string_split(file_name, '_')[3] = 'UL' THEN 'UL' ELSE 'DL' END AS direction
FROM landing_files WHERE suffix(file_name, '.csv')"""

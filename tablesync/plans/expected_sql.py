"""DuckDB SQL that states the result of the report jobs, over views named after the tables.

These are independent restatements used as test oracles: each constant is named for what
it computes and is compared with the Spark job of the same purpose.
"""

# Partition value escaped as a directory name: characters below U+0020, DEL and the
# listed specials become %XX.
_ESC = (
    "array_to_string(list_transform(string_split({v}, ''), lambda c: CASE WHEN c IN "
    "('\"', '#', '%', '''', '*', '/', ':', '=', '?', '\\', '{{', '[', ']', '^', chr(127)) "
    "OR ord(c) < 32 THEN '%' || upper(printf('%02x', ord(c))) ELSE c END), '')"
)
_DEFAULT = "'__HIVE_DEFAULT_PARTITION__'"

_LAYOUT = """
  CASE WHEN hv_partition_doornot = 'not' THEN 'flat'
       WHEN hv_partition_doornot = 'do' AND hv_partition_column_union = 'true' THEN 'date_columns'
       WHEN hv_partition_doornot = 'do' AND hv_partition_choose = 'add' THEN 'date'
       WHEN hv_partition_doornot = 'do' AND hv_partition_choose = 'notadd' THEN 'columns' END"""

JOB_SPECS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM sync_jobs),
s AS (
  SELECT *, {_LAYOUT} AS layout, trim(hv_partition_add_column) AS addc,
    list_filter(list_transform(string_split(coalesce(hv_partition_notadd_column, ''), ','), lambda x: trim(x)),
                lambda x: x <> '') AS nk
  FROM r)
SELECT msl_dbase, msl_table, hv_dbase, hv_table, layout,
  CASE WHEN layout IN ('date', 'date_columns') THEN addc END AS date_column,
  CASE layout WHEN 'flat' THEN []::VARCHAR[]
              WHEN 'columns' THEN nk
              WHEN 'date' THEN list_filter([addc], lambda x: x IS NOT NULL AND x <> '')
              WHEN 'date_columns' THEN list_concat(list_filter([addc], lambda x: x IS NOT NULL AND x <> ''), nk)
  END AS keys
FROM s
"""

MASKED_CONTROL_SQL = "SELECT * REPLACE (CASE WHEN msl_passwd IS NOT NULL THEN '****' END AS msl_passwd) FROM sync_jobs"

COLUMN_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT table_schema, table_name, snapshot_date, column_name, column_type FROM column_snapshots),
d AS (SELECT DISTINCT table_schema, table_name, snapshot_date FROM s),
pairs AS (
  SELECT * FROM (SELECT *, lag(snapshot_date) OVER (PARTITION BY table_schema, table_name ORDER BY snapshot_date)
                 AS prev_date FROM d) WHERE prev_date IS NOT NULL),
n AS (SELECT p.*, s.column_name, s.column_type FROM pairs p JOIN s USING (table_schema, table_name, snapshot_date)),
o AS (SELECT p.*, s.column_name, s.column_type FROM pairs p JOIN s
      ON s.table_schema = p.table_schema AND s.table_name = p.table_name AND s.snapshot_date = p.prev_date),
n_only AS (SELECT * FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.table_schema = n.table_schema
      AND o.table_name = n.table_name AND o.snapshot_date = n.snapshot_date AND o.column_name = n.column_name)),
o_only AS (SELECT * FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE o.table_schema = n.table_schema
      AND o.table_name = n.table_name AND o.snapshot_date = n.snapshot_date AND o.column_name = n.column_name)),
cc AS (SELECT a.*, b.column_name AS o_name, b.column_type AS o_type FROM n_only a JOIN o_only b
      ON a.table_schema = b.table_schema AND a.table_name = b.table_name AND a.snapshot_date = b.snapshot_date
      AND lower(a.column_name) = lower(b.column_name))
SELECT n.table_schema, n.table_name, n.snapshot_date, n.prev_date, n.column_name, 'type_changed' AS change,
       o.column_type AS old_type, n.column_type AS new_type
FROM n JOIN o USING (table_schema, table_name, snapshot_date, prev_date, column_name) WHERE n.column_type <> o.column_type
UNION ALL SELECT table_schema, table_name, snapshot_date, prev_date, column_name, 'case_changed', o_type, column_type FROM cc
UNION ALL SELECT table_schema, table_name, snapshot_date, prev_date, column_name, 'type_changed', o_type, column_type
  FROM cc WHERE o_type <> column_type
UNION ALL SELECT table_schema, table_name, snapshot_date, prev_date, column_name, 'added', NULL, column_type FROM n_only a
  WHERE NOT EXISTS (SELECT 1 FROM cc WHERE cc.table_schema = a.table_schema AND cc.table_name = a.table_name
                    AND cc.snapshot_date = a.snapshot_date AND cc.column_name = a.column_name)
UNION ALL SELECT table_schema, table_name, snapshot_date, prev_date, column_name, 'dropped', column_type, NULL FROM o_only b
  WHERE NOT EXISTS (SELECT 1 FROM cc WHERE cc.table_schema = b.table_schema AND cc.table_name = b.table_name
                    AND cc.snapshot_date = b.snapshot_date AND cc.o_name = b.column_name)
"""

TYPE_MAPPING_SQL = r"""
WITH s AS (SELECT DISTINCT table_schema, table_name, snapshot_date, column_name, column_type FROM column_snapshots),
l AS (SELECT table_schema, table_name, max(snapshot_date) AS d FROM s GROUP BY ALL),
x AS (SELECT s.*, lower(trim(column_type)) AS t FROM s JOIN l
      ON s.table_schema = l.table_schema AND s.table_name = l.table_name AND s.snapshot_date = l.d),
y AS (SELECT *, regexp_extract(t, '^([a-z]+)', 1) AS base,
        regexp_replace(regexp_extract(t, '^[a-z]+\s*\(([^)]*)\)', 1), '\s', '', 'g') AS args,
        regexp_matches(t, '\bunsigned\b') AS uns FROM x)
SELECT table_schema, table_name, column_name, column_type, CASE
  WHEN base = 'tinyint' AND args = '1' THEN 'boolean'
  WHEN base = 'bit' AND args IN ('1', '') THEN 'boolean'
  WHEN base = 'bit' THEN 'binary'
  WHEN base = 'tinyint' THEN 'tinyint'
  WHEN base = 'smallint' THEN 'smallint'
  WHEN base = 'mediumint' THEN 'int'
  WHEN base IN ('int', 'integer') AND uns THEN 'bigint'
  WHEN base IN ('int', 'integer') THEN 'int'
  WHEN base = 'bigint' AND uns THEN 'decimal(20,0)'
  WHEN base = 'bigint' THEN 'bigint'
  WHEN base = 'float' THEN 'float'
  WHEN base = 'double' THEN 'double'
  WHEN base IN ('decimal', 'numeric') AND regexp_full_match(args, '(\d+(,\d+)?)?') THEN
    'decimal(' || coalesce(nullif(regexp_extract(args, '^(\d+)', 1), ''), '10') || ','
    || coalesce(nullif(regexp_extract(args, '^\d+,(\d+)$', 1), ''), '0') || ')'
  WHEN base IN ('char', 'varchar', 'text', 'tinytext', 'mediumtext', 'longtext', 'enum', 'set', 'json') THEN 'string'
  WHEN base IN ('binary', 'varbinary', 'blob', 'tinyblob', 'mediumblob', 'longblob') THEN 'binary'
  WHEN base = 'date' THEN 'date'
  WHEN base = 'datetime' THEN 'timestamp_ntz'
  WHEN base = 'timestamp' THEN 'timestamp' END AS spark_type
FROM y
"""

_CONTROL = ["msl_dbase", "msl_table", "msl_user", "msl_passwd", "msl_host", "hv_dbase", "hv_table",
            "hv_partition_doornot", "hv_partition_choose", "hv_partition_notadd_column",
            "hv_partition_add_column", "hv_partition_column_union"]
_MEMBER_TEXT = ["open_id", "nickname", "gender", "mobile_masked", "member_level"]
_TEXT_VALUES = " UNION ALL ".join(
    [f"SELECT 'sync_jobs' AS table_name, '{c}' AS column_name, nullif(trim({c}), '') AS v FROM sync_jobs"
     for c in _CONTROL]
    + [f"SELECT 'member_profile', '{c}', nullif(trim({c}), '') FROM member_profile" for c in _MEMBER_TEXT]
)
TEXT_TYPES_SQL = r"""
WITH u AS (""" + _TEXT_VALUES + r""")
SELECT table_name, column_name, CASE
  WHEN count(v) = 0 THEN NULL
  WHEN count(v) = count(*) FILTER (WHERE lower(v) IN ('true', 'false')) THEN 'boolean'
  WHEN count(v) = count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)
    THEN 'bigint'
  WHEN count(v) = count(*) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
    THEN 'double'
  WHEN count(v) = count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   AND try_strptime(v, '%Y-%m-%d') IS NOT NULL) THEN 'date'
  WHEN count(v) = count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                                   AND try_strptime(substr(v, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'timestamp'
  ELSE 'string' END AS inferred
FROM u GROUP BY ALL
"""

LEDGER_ENTRY_COUNTS_SQL = (
    "SELECT mysqltable, hivetable, hivepartition, count(*) AS times_logged FROM sync_ledger GROUP BY ALL"
)

LEDGER_TARGET_SUMMARY_SQL = r"""
SELECT hivetable, count(DISTINCT mysqltable) AS sources, count(DISTINCT hivepartition) AS partitions,
       count(*) AS ledger_rows, min(d) AS first_load_date, max(d) AS last_load_date
FROM (SELECT *, CAST(try_strptime(nullif(regexp_extract(hivepartition,
        '(^|, )load_date=''(\d{4}-\d{2}-\d{2})''(, |$)', 2), ''), '%Y-%m-%d') AS DATE) AS d FROM sync_ledger)
GROUP BY hivetable
"""

_ITEMS = ("list_transform(string_split(hivepartition, ''', '), lambda x, i: CASE WHEN i < len(string_split("
          "hivepartition, ''', ')) THEN x || '''' ELSE x END)")
LEDGER_CATALOG_SQL = f"""
WITH l AS (
  SELECT DISTINCT split_part(hivetable, '.', 1) AS db_name,
    substr(hivetable, instr(hivetable, '.') + 1) AS tbl_name,
    array_to_string(list_transform({_ITEMS}, lambda it: substr(it, 1, instr(it, '=''') - 1) || '='
      || {_ESC.format(v="regexp_extract(it, '^[^'']*''(.*)''$', 1)")}), '/') AS part_name
  FROM sync_ledger WHERE hivepartition <> 'null' AND instr(hivetable, '.') > 0),
c AS (SELECT DISTINCT db_name, tbl_name, part_name FROM catalog_partitions)
SELECT coalesce(l.db_name, c.db_name) AS db_name, coalesce(l.tbl_name, c.tbl_name) AS tbl_name,
  coalesce(l.part_name, c.part_name) AS part_name,
  CASE WHEN l.db_name IS NOT NULL AND c.db_name IS NOT NULL THEN 'both'
       WHEN l.db_name IS NOT NULL THEN 'ledger_only' ELSE 'catalog_only' END AS status
FROM l FULL JOIN c ON l.db_name = c.db_name AND l.tbl_name = c.tbl_name AND l.part_name = c.part_name
"""

_DATA_FILES = r"""
data_files AS (
  SELECT path, size_bytes, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
         regexp_extract(path, '^(.*?)/[^/]+\.db/', 1) AS root FROM (
    SELECT *, CASE WHEN regexp_extract(path, '^(.*?)/[^/]+\.db/', 1) <> ''
                   THEN regexp_extract(path, '^(.*?)/[^/]+\.db/', 1)
                   ELSE regexp_extract(path, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)', 1) END AS prefix
    FROM warehouse_files)
  WHERE NOT regexp_matches(substr(path, length(prefix) + 1), '/[_.]'))
"""

CATALOG_FILES_SQL = f"""
WITH {_DATA_FILES},
d AS (SELECT dir, count(*) AS files, sum(size_bytes) AS bytes FROM data_files GROUP BY dir),
c AS (SELECT DISTINCT location FROM catalog_partitions)
SELECT coalesce(c.location, d.dir) AS location,
  CASE WHEN c.location IS NOT NULL AND d.dir IS NOT NULL THEN 'ok' WHEN c.location IS NOT NULL THEN 'stale'
       ELSE 'orphan' END AS status,
  coalesce(d.files, 0)::BIGINT AS files, coalesce(d.bytes, 0)::BIGINT AS bytes
FROM c FULL JOIN d ON c.location = d.dir
"""

SMALL_FILES_SQL = f"""
WITH {_DATA_FILES}
SELECT dir AS directory, count(*) FILTER (WHERE size_bytes < 33554432) AS small_files, count(*) AS files,
       sum(size_bytes) AS bytes, greatest(1, ceil(sum(size_bytes) / 134217728))::BIGINT AS target_files
FROM data_files GROUP BY dir HAVING count(*) FILTER (WHERE size_bytes < 33554432) >= 10
"""

REPAIRED_PARTITIONS_SQL = f"""
WITH {_DATA_FILES},
t AS (SELECT * FROM (VALUES ('ods', 'visit_log'), ('test', 'event_info_by_user')) v(db_name, tbl_name)),
kc AS (SELECT c.db_name, c.tbl_name, list_transform(string_split(part_name, '/'), lambda s: split_part(s, '=', 1)) AS keys,
              count(*) AS n FROM catalog_partitions c JOIN t USING (db_name, tbl_name) GROUP BY ALL),
k AS (SELECT db_name, tbl_name, arg_max(keys, n) AS keys FROM kc GROUP BY ALL),
d AS (SELECT DISTINCT dir, root FROM data_files),
x AS (SELECT t.db_name, t.tbl_name, d.dir,
        substr(d.dir, length(root || '/' || t.db_name || '.db/' || t.tbl_name || '/') + 1) AS part_name
      FROM d, t WHERE starts_with(d.dir, root || '/' || t.db_name || '.db/' || t.tbl_name || '/'))
SELECT x.db_name, x.tbl_name, x.part_name, x.dir AS location FROM x LEFT JOIN k USING (db_name, tbl_name)
WHERE x.part_name <> ''
  AND list_bool_and(list_transform(string_split(x.part_name, '/'), lambda s: contains(s, '=')))
  AND (k.keys IS NULL OR list_transform(string_split(x.part_name, '/'), lambda s: split_part(s, '=', 1)) = k.keys)
"""

EXPIRED_DATES_SQL = r"""
SELECT DISTINCT db_name, tbl_name, part_name FROM catalog_partitions
WHERE starts_with(split_part(part_name, '/', 1), 'load_date=')
  AND regexp_full_match(substr(split_part(part_name, '/', 1), 11), '\d{4}-\d{2}-\d{2}')
  AND CAST(try_strptime(substr(split_part(part_name, '/', 1), 11), '%Y-%m-%d') AS DATE) < DATE '2026-04-01'
"""

DISTINCT_PARTITIONS_SQL = (
    "SELECT DISTINCT nullif(event_name, '') AS event_name, nullif(store_code, '') AS store_code FROM event_info"
)

PARTITION_LABELS_SQL = f"""
SELECT *, 'mall_code=''' || coalesce(mall_code, {_DEFAULT}) || ''', store_code=''' || coalesce(store_code, {_DEFAULT})
       || ''', event_name=''' || coalesce(event_name, {_DEFAULT}) || '''' AS label
FROM (SELECT DISTINCT nullif(mall_code, '') AS mall_code, nullif(store_code, '') AS store_code,
             nullif(event_name, '') AS event_name FROM event_info)
"""

PARTITION_PATHS_SQL = f"""
SELECT *, 'store_code=' || coalesce({_ESC.format(v='store_code')}, {_DEFAULT})
       || '/event_name=' || coalesce({_ESC.format(v='event_name')}, {_DEFAULT}) AS path
FROM (SELECT DISTINCT nullif(store_code, '') AS store_code, nullif(event_name, '') AS event_name FROM event_info)
"""

DEDUPED_EVENTS_SQL = """
SELECT min(id) AS id, open_id, event_name, mall_code, store_code, page_path, extra, amount, duration_ms, is_deleted,
       create_time, update_time, count(*) AS copies
FROM event_info GROUP BY ALL
"""

LATEST_REDEMPTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT upper(trim(coupon_code)) AS coupon_key, *,
    row_number() OVER (PARTITION BY upper(trim(coupon_code)) ORDER BY redeemed_at DESC NULLS LAST,
                       redemption_id DESC) AS rn
  FROM coupon_redemptions WHERE coupon_code IS NOT NULL AND trim(coupon_code) <> '')
WHERE rn = 1
"""

SKEW_SQL = """
WITH c AS (SELECT nullif(open_id, '') AS open_id, count(*) AS rows FROM event_info GROUP BY 1)
SELECT open_id, rows, rows / (SELECT count(*) FROM event_info) AS share,
       rank() OVER (ORDER BY rows DESC) AS rank FROM c
"""

HOT_KEYS_SQL = """
WITH c AS (SELECT open_id, count(*) AS rows FROM event_info WHERE open_id IS NOT NULL AND open_id <> '' GROUP BY 1)
SELECT (row_number() OVER (ORDER BY rows DESC, open_id))::INT AS rank, open_id, rows,
       rows / (SELECT count(*) FROM event_info) AS share
FROM c ORDER BY rows DESC, open_id LIMIT 20
"""

_LAST_EVENT = """
e AS (SELECT DISTINCT * FROM member_binlog),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY log_pos DESC) AS rn FROM e)
         WHERE rn = 1),
fd AS (SELECT member_id, min(log_pos) FILTER (WHERE op = 'delete') AS first_delete FROM e GROUP BY 1)"""

APPLIED_CHANGES_SQL = f"""
WITH {_LAST_EVENT}
SELECT coalesce(p.member_id, l.member_id) AS member_id,
  CASE WHEN l.member_id IS NOT NULL THEN l.open_id ELSE p.open_id END AS open_id,
  CASE WHEN l.member_id IS NOT NULL THEN l.nickname ELSE p.nickname END AS nickname,
  CASE WHEN l.member_id IS NULL OR fd.first_delete IS NULL THEN p.gender END AS gender,
  CASE WHEN l.member_id IS NULL OR fd.first_delete IS NULL THEN p.birthday END AS birthday,
  CASE WHEN l.member_id IS NULL OR fd.first_delete IS NULL THEN p.mobile_masked END AS mobile_masked,
  CASE WHEN l.member_id IS NOT NULL THEN l.member_level ELSE p.member_level END AS member_level,
  CASE WHEN l.member_id IS NOT NULL THEN l.points ELSE p.points END AS points,
  CASE WHEN l.member_id IS NULL OR fd.first_delete IS NULL THEN p.register_time END AS register_time,
  CASE WHEN l.member_id IS NOT NULL THEN l.update_time ELSE p.update_time END AS update_time
FROM member_profile p FULL JOIN last l ON p.member_id = l.member_id LEFT JOIN fd ON fd.member_id = l.member_id
WHERE l.member_id IS NULL OR l.op <> 'delete'
"""

UPSERTED_MEMBERS_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY log_pos DESC) AS rn
                          FROM member_binlog WHERE op IN ('insert', 'update')) WHERE rn = 1)
SELECT coalesce(t.member_id, b.member_id) AS member_id,
  CASE WHEN b.member_id IS NOT NULL THEN b.open_id ELSE t.open_id END AS open_id,
  CASE WHEN b.member_id IS NOT NULL THEN b.nickname ELSE t.nickname END AS nickname,
  t.gender, t.birthday, t.mobile_masked,
  CASE WHEN b.member_id IS NOT NULL THEN b.member_level ELSE t.member_level END AS member_level,
  CASE WHEN b.member_id IS NOT NULL THEN b.points ELSE t.points END AS points,
  t.register_time,
  CASE WHEN b.member_id IS NOT NULL THEN b.update_time ELSE t.update_time END AS update_time
FROM member_profile t FULL JOIN b ON t.member_id = b.member_id
"""

_MEMBER_COLS = ["birthday", "gender", "member_level", "mobile_masked", "nickname", "open_id", "points",
                "register_time", "update_time"]
SNAPSHOT_DIFF_SQL = f"""
WITH n AS ({APPLIED_CHANGES_SQL}),
j AS (SELECT coalesce(o.member_id, n.member_id) AS member_id, o.member_id IS NOT NULL AS in_old,
             n.member_id IS NOT NULL AS in_new,
             list_filter([{', '.join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _MEMBER_COLS)}],
                         lambda x: x IS NOT NULL) AS diffs
      FROM member_profile o FULL JOIN n ON o.member_id = n.member_id)
SELECT member_id,
  CASE WHEN NOT in_old THEN 'inserted' WHEN NOT in_new THEN 'deleted' ELSE 'updated' END AS change,
  CASE WHEN in_old AND in_new THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_old OR NOT in_new OR len(diffs) > 0
"""

MEMBER_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT member_id, log_pos, op, open_id, nickname, member_level, points, commit_time
           FROM member_binlog),
t AS (SELECT member_id, 0 AS src, NULL::BIGINT AS log_pos, 'snapshot' AS op, open_id, nickname, member_level, points,
             coalesce(update_time, register_time) AS valid_from FROM member_profile
      UNION ALL SELECT member_id, 1, log_pos, op, open_id, nickname, member_level, points, commit_time FROM e),
l AS (SELECT *, lead(valid_from) OVER (PARTITION BY member_id ORDER BY src, log_pos) AS valid_to FROM t)
SELECT member_id, (row_number() OVER (PARTITION BY member_id ORDER BY src, log_pos))::INT AS version,
       open_id, nickname, member_level, points, valid_from, valid_to, valid_to IS NULL AS is_current
FROM l WHERE op <> 'delete'
"""

# Common table expressions resolving and validating the control rows (used by several
# statements below): r distinct rows, s layout and key lists, k keys and date column,
# snap / latest / earliest column snapshots, f the failed checks of every row.
VALIDATED_CTE = f"""
r AS (SELECT DISTINCT * FROM sync_jobs),
s AS (
  SELECT *, {_LAYOUT} AS layout, trim(hv_partition_add_column) AS addc,
    list_filter(list_transform(string_split(coalesce(hv_partition_notadd_column, ''), ','), lambda x: trim(x)),
                lambda x: x <> '') AS nk,
    lower(trim(msl_dbase)) AS sl, lower(trim(msl_table)) AS tl
  FROM r),
k AS (
  SELECT *,
    CASE layout WHEN 'flat' THEN []::VARCHAR[] WHEN 'columns' THEN nk
                WHEN 'date' THEN list_filter([addc], lambda x: x IS NOT NULL AND x <> '')
                WHEN 'date_columns' THEN list_concat(list_filter([addc], lambda x: x IS NOT NULL AND x <> ''), nk)
    END AS keys,
    CASE WHEN layout IN ('date', 'date_columns') THEN addc END AS date_column,
    count(*) OVER (PARTITION BY sl, tl) AS same_source
  FROM s),
snap AS (SELECT DISTINCT lower(trim(table_schema)) AS sl, lower(trim(table_name)) AS tl, snapshot_date, column_name,
                column_type FROM column_snapshots),
latest AS (SELECT sl, tl, max(snapshot_date) AS d FROM snap GROUP BY ALL),
earliest AS (SELECT sl, tl, min(snapshot_date) AS d FROM snap GROUP BY ALL),
cols AS (SELECT s.sl, s.tl, list(lower(s.column_name)) AS names FROM snap s JOIN latest l
         ON s.sl = l.sl AND s.tl = l.tl AND s.snapshot_date = l.d GROUP BY ALL),
j AS (SELECT k.*, cols.names FROM k LEFT JOIN cols ON k.sl = cols.sl AND k.tl = cols.tl),
f AS (
  SELECT *, list_filter([
    CASE WHEN same_source > 1 THEN 'duplicate source' END,
    CASE WHEN names IS NULL THEN 'no column snapshot' END,
    CASE WHEN layout IS NULL THEN 'unknown layout' END,
    CASE WHEN layout IN ('columns', 'date', 'date_columns') AND len(coalesce(keys, [])) = 0
         THEN 'no partition keys' END,
    CASE WHEN layout IN ('date', 'date_columns') AND coalesce(contains(date_column, ','), false)
         THEN 'several date columns' END,
    CASE WHEN layout IN ('date', 'date_columns') AND names IS NOT NULL
              AND coalesce(list_contains(names, lower(date_column)), false) THEN 'date column is a source column' END,
    CASE WHEN layout IN ('columns', 'date_columns') AND names IS NOT NULL
              AND len(list_filter(nk, lambda x: NOT list_contains(names, lower(x)))) > 0 THEN 'key not in source' END,
    CASE WHEN layout IN ('columns', 'date_columns') AND names IS NOT NULL
              AND len(list_filter(names, lambda n: NOT list_contains(list_transform(nk, lambda x: lower(x)), n))) = 0
         THEN 'keys cover every column' END
  ], lambda x: x IS NOT NULL) AS failed
  FROM j)
"""

VALIDATED_JOBS_SQL = f"""
WITH {VALIDATED_CTE}
SELECT msl_dbase, msl_table, hv_dbase, hv_table, len(failed) = 0 AS valid,
       CASE WHEN len(failed) > 0 THEN array_to_string(failed, '; ') END AS reasons
FROM f
"""

DRIFT_ACTIONS_SQL = f"""
WITH {VALIDATED_CTE},
v AS (SELECT * FROM f WHERE len(failed) = 0),
src AS (SELECT s.sl, s.tl, lower(s.column_name) AS n, s.column_type AS t FROM snap s JOIN latest l
        ON s.sl = l.sl AND s.tl = l.tl AND s.snapshot_date = l.d),
tgt AS (SELECT s.sl, s.tl, lower(s.column_name) AS n, s.column_type AS t FROM snap s JOIN earliest e
        ON s.sl = e.sl AND s.tl = e.tl AND s.snapshot_date = e.d),
counts AS (
  SELECT src.sl, src.tl,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.sl = src.sl AND tgt.tl = src.tl AND tgt.n = src.n))
      AS new_columns,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tgt WHERE tgt.sl = src.sl AND tgt.tl = src.tl AND tgt.n = src.n
                                   AND tgt.t <> src.t)) AS type_changes
  FROM src GROUP BY ALL)
SELECT v.msl_dbase, v.msl_table, v.hv_dbase, v.hv_table,
  CASE WHEN c.new_columns = 0 AND c.type_changes = 0 THEN 'reload'
       WHEN v.layout NOT IN ('date', 'date_columns') THEN 'rebuild'
       WHEN c.type_changes > 0 THEN 'reject' ELSE 'add_columns' END AS action,
  c.new_columns::INT AS new_columns, c.type_changes::INT AS type_changes
FROM v JOIN counts c ON v.sl = c.sl AND v.tl = c.tl
"""

_EVENT_COLUMNS = ["id", "open_id", "event_name", "mall_code", "store_code", "page_path", "extra", "amount",
                  "duration_ms", "is_deleted", "create_time", "update_time"]
_EVENT_MAP = "map([{}], [{}])".format(
    ", ".join(f"'{c}'" for c in _EVENT_COLUMNS), ", ".join(f"CAST({c} AS VARCHAR)" for c in _EVENT_COLUMNS)
)

PARTITION_GUARD_SQL = f"""
WITH {VALIDATED_CTE},
g AS (SELECT DISTINCT msl_dbase, msl_table, hv_dbase, hv_table,
             CASE WHEN layout IN ('columns', 'date_columns') THEN nk ELSE []::VARCHAR[] END AS sk
      FROM k WHERE trim(msl_table) = 'event_info' AND layout IN ('columns', 'date', 'date_columns')),
known AS (SELECT * FROM g
          WHERE len(list_filter(sk, lambda x: NOT list_contains([{", ".join(f"'{c}'" for c in _EVENT_COLUMNS)}],
                                                                 lower(x)))) = 0),
e AS (SELECT {_EVENT_MAP} AS m FROM event_info),
t AS (SELECT known.msl_dbase, known.msl_table, known.hv_dbase, known.hv_table, known.sk,
             list_transform(known.sk, lambda x: nullif(e.m[lower(x)], '')) AS tup, count(*) AS n
      FROM known, e GROUP BY ALL),
p AS (SELECT msl_dbase, msl_table, hv_dbase, hv_table, sk, count(*) AS partitions,
             max(n) / sum(n) AS largest_share FROM t GROUP BY ALL)
SELECT g.msl_dbase, g.msl_table, g.hv_dbase, g.hv_table, p.partitions, p.largest_share,
       coalesce(p.partitions <= 10000, false) AS allowed
FROM g LEFT JOIN p ON g.msl_dbase IS NOT DISTINCT FROM p.msl_dbase AND g.msl_table IS NOT DISTINCT FROM p.msl_table
  AND g.hv_dbase IS NOT DISTINCT FROM p.hv_dbase AND g.hv_table IS NOT DISTINCT FROM p.hv_table AND g.sk = p.sk
"""

STALE_STATS_SQL = f"""
WITH {_DATA_FILES},
d AS (SELECT dir, count(*) AS actual_files, sum(size_bytes) AS actual_bytes FROM data_files GROUP BY dir)
SELECT c.db_name, c.tbl_name, c.part_name, c.num_files, c.total_size,
  coalesce(d.actual_files, 0)::BIGINT AS actual_files, coalesce(d.actual_bytes, 0)::BIGINT AS actual_bytes,
  CASE WHEN c.num_files IS NULL OR c.total_size IS NULL THEN 'missing'
       WHEN c.num_files = coalesce(d.actual_files, 0) AND c.total_size = coalesce(d.actual_bytes, 0) THEN 'fresh'
       ELSE 'stale' END AS status
FROM catalog_partitions c LEFT JOIN d ON c.location = d.dir
"""

LEFTOVER_FILES_SQL = r"""
WITH p AS (
  SELECT *, CASE WHEN regexp_extract(path, '^(.*?)/[^/]+\.db/', 1) <> ''
                 THEN regexp_extract(path, '^(.*?)/[^/]+\.db/', 1)
                 ELSE regexp_extract(path, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)', 1) END AS prefix
  FROM warehouse_files),
r AS (SELECT *, string_split(substr(path, length(prefix) + 2), '/') AS seg FROM p)
SELECT regexp_replace(seg[1], '\.db$', '') AS db_name, seg[2] AS tbl_name, count(*) AS files,
       sum(size_bytes) AS bytes, min(modification_time) AS oldest
FROM r
WHERE ends_with(seg[1], '.db')
  AND len(list_filter(seg[3:], lambda s: regexp_matches(s, '^(\.hive-staging|\.spark-staging|_temporary)'))) > 0
GROUP BY ALL
"""

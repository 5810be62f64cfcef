"""SQL text shared by the DuckDB statements that say, in plain SQL, what each job
returns.  They read the same tables (registered as views under their names) and are used only to
check the Spark jobs on small inputs."""


def split_sql(expr: str, sep: str) -> str:
    """Java-style split: leading and inner empty fields kept, trailing ones dropped."""
    stripped = f"regexp_replace({expr}, '{sep}+$', '')"
    return (f"(CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = '' THEN [''] "
            f"WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({stripped}, '{sep}') END)")


def int_sql(expr: str, typ: str = "INTEGER") -> str:
    """Strict integer: an optional sign and ASCII digits, in range, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {typ}) END)"


def records_sql(table: str, value: str = "line") -> str:
    """Distinct records of a topic table."""
    return (f"SELECT DISTINCT kafka_partition, kafka_offset, arrival_ts, {value} FROM {table}")


def parsed_activity_sql() -> str:
    return f"""
    SELECT kafka_partition, kafka_offset, arrival_ts, f[1] AS uid, f[2] AS aid, f[3] AS time,
           typ AS type, f[5] AS province
    FROM (SELECT *, {int_sql('f[4]')} AS typ
          FROM (SELECT *, {split_sql('line', ',')} AS f FROM ({records_sql('activity_log')})))
    WHERE line IS NOT NULL AND len(f) >= 5 AND typ IS NOT NULL"""


def parsed_pair_sql(table: str, sep: str, key: str, value: str) -> str:
    return f"""
    SELECT kafka_partition, kafka_offset, arrival_ts, f[1] AS {key}, v AS {value}
    FROM (SELECT *, {int_sql('f[2]')} AS v
          FROM (SELECT *, {split_sql('line', sep)} AS f FROM ({records_sql(table)})))
    WHERE line IS NOT NULL AND len(f) >= 2 AND v IS NOT NULL"""


def parsed_timed_sql() -> str:
    return f"""
    SELECT kafka_partition, kafka_offset, arrival_ts, make_timestamp(ms * 1000) AS event_ts,
           ms, f[2] AS key, v AS value
    FROM (SELECT *, {int_sql('f[1]', 'BIGINT')} AS ms, {int_sql('f[3]')} AS v
          FROM (SELECT *, {split_sql('line', ',')} AS f FROM ({records_sql('timed_lines')})))
    WHERE line IS NOT NULL AND len(f) >= 3 AND ms IS NOT NULL AND v IS NOT NULL"""


def changes_sql() -> str:
    """Flattened insert/update/delete changes of activity_cdc, with their order columns."""
    return f"""
    SELECT kafka_partition, kafka_offset, arrival_ts, i::INTEGER AS pos,
           json_extract_string(data, '$[' || i || '].a_id') AS aid,
           json_extract_string(data, '$[' || i || '].a_name') AS aname, op
    FROM (SELECT *, unnest(range(json_array_length(data)::BIGINT)) AS i
          FROM (SELECT kafka_partition, kafka_offset, arrival_ts,
                       json_extract(payload, '$.data') AS data,
                       json_extract_string(payload, '$.type') AS op
                FROM ({records_sql('activity_cdc', 'payload')})
                WHERE payload IS NOT NULL AND json_valid(payload)
                  AND json_type(payload) = 'OBJECT'
                  AND lower(json_extract_string(payload, '$.type')) IN ('insert', 'update', 'delete')
                  AND json_type(json_extract(payload, '$.data')) = 'ARRAY'))"""


def tokens_sql(source: str) -> str:
    """Tokens of ``source`` (columns kafka_partition, kafka_offset, arrival_ts, line)."""
    return f"""
    SELECT kafka_partition, kafka_offset, arrival_ts, (i - 1)::INTEGER AS pos, toks[i] AS word
    FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS i
          FROM (SELECT *, {split_sql('line', ' ')} AS toks FROM ({source})
                WHERE line IS NOT NULL))"""

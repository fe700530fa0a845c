"""Reference SQL for DuckDB, one constant per query, as an independent check.

The statements run over views named like the tables (``rsvp_feed``,
``topic_state``, ...).  They restate each query's rules in plain SQL with
DuckDB's own JSON functions and straightforward window functions, without any of
the Spark plan's scale devices (slots, probes, partial aggregates), so an
agreement between the two is meaningful.

Timestamps are compared in UTC as naive timestamps.
"""

from __future__ import annotations

# Leading and trailing characters U+0000 to U+0020 removed.
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _num_text(field: str) -> str:
    return f"(value ->> '$.{field}')"


def _num_value(field: str) -> str:
    return f"CAST(trunc(TRY_CAST({_num_text(field)} AS DECIMAL(38,9))) AS BIGINT)"


def _num_bad(field: str) -> str:
    return f"({_num_text(field)} IS NOT NULL AND TRY_CAST({_num_text(field)} AS DECIMAL(38,9)) IS NULL)"


_REASON = f"""CASE
      WHEN value IS NULL THEN 'null'
      WHEN regexp_full_match(value, '[\\x00-\\x20]*') THEN 'empty'
      WHEN NOT json_valid(value) THEN 'syntax'
      WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
      WHEN {_num_bad('rsvp_id')} OR {_num_bad('mtime')} OR {_num_bad('guests')} THEN 'bad_number'
    END"""

_TOPIC_NAMES = """CASE WHEN json_type(value, '$.group.group_topics') = 'ARRAY'
      THEN list_transform(CAST(json_extract(value, '$.group.group_topics') AS JSON[]), lambda t: t ->> '$.topic_name')
      ELSE CAST([] AS VARCHAR[]) END"""

# decoded: one row per feed row with the decoded fields and the malformed reason.
DECODED_CTE = f"""
feed AS (
  SELECT feed_topic, feed_partition, msg_offset, value,
         CAST(arrival_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrival_ts
  FROM rsvp_feed),
judged AS (
  SELECT *, {_REASON} AS reason FROM feed),
decoded AS (
  SELECT feed_topic, feed_partition, msg_offset, arrival_ts, value, reason,
         reason IS NOT NULL AS malformed,
         CASE WHEN reason IS NULL THEN coalesce(value ->> '$.response', 'no') ELSE 'no' END AS response,
         CASE WHEN reason IS NULL THEN coalesce({_num_value('rsvp_id')}, 0) ELSE 0 END AS rsvp_id,
         CASE WHEN reason IS NULL THEN coalesce({_num_value('mtime')}, 0) ELSE 0 END AS mtime,
         CASE WHEN reason IS NULL THEN coalesce({_num_value('guests')}, 0) ELSE 0 END AS guests,
         CASE WHEN reason IS NULL THEN coalesce(value ->> '$.event.event_name', '') ELSE '' END AS event_name,
         CASE WHEN reason IS NULL THEN {_TOPIC_NAMES} ELSE CAST([] AS VARCHAR[]) END AS topic_names
  FROM judged),
interested AS (
  SELECT * FROM decoded WHERE NOT malformed AND lower({_trim('response')}) = 'yes'),
marked AS (
  SELECT *, lag(arrival_ts) OVER (PARTITION BY rsvp_id
              ORDER BY arrival_ts, feed_topic, feed_partition, msg_offset) AS prev_arrival
  FROM interested),
kept AS (
  SELECT * FROM marked WHERE prev_arrival IS NULL OR arrival_ts - prev_arrival >= INTERVAL 10 MINUTE),
latest AS (
  SELECT max(arrival_ts) AS as_of FROM feed)"""


def _fanout_all(source: str) -> str:
    return f"""
exploded AS (
  SELECT feed_topic, feed_partition, msg_offset, rsvp_id, guests, mtime, arrival_ts,
         unnest(list_concat(topic_names, [event_name])) AS name,
         generate_subscripts(list_concat(topic_names, [event_name]), 1) - 1 AS pos
  FROM {source}),
topic_rows AS (
  SELECT feed_topic, feed_partition, msg_offset, CAST(pos AS INTEGER) AS pos, {_trim('name')} AS topic, rsvp_id,
         1 + guests AS weight, CAST(trunc(mtime / 3600000.0) AS BIGINT) AS bucket, arrival_ts
  FROM exploded
  WHERE name IS NOT NULL AND {_trim('name')} <> '')"""


def _fanout_first(source: str) -> str:
    return f"""
topic_rows AS (
  SELECT feed_topic, feed_partition, msg_offset,
         {_trim("coalesce(list_filter(topic_names, lambda x: x IS NOT NULL)[1], event_name)")} AS topic,
         rsvp_id, 1 + guests AS weight, CAST(trunc(mtime / 3600000.0) AS BIGINT) AS bucket, arrival_ts
  FROM {source})"""


# Replay: every ten-minute window starting on a whole minute holds each id once,
# as its earliest copy; the window end stands in for the arrival.
REPLAY_CTE = """
windows AS (
  SELECT i.*, date_trunc('minute', arrival_ts) - k * INTERVAL 1 MINUTE AS window_start
  FROM interested i, range(0, 10) AS r(k)),
ranked_copies AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, rsvp_id
              ORDER BY arrival_ts, feed_topic, feed_partition, msg_offset) AS copy_no,
         count(*) OVER (PARTITION BY window_start, rsvp_id) AS copies
  FROM windows),
replayed AS (
  SELECT feed_topic, feed_partition, msg_offset, rsvp_id, guests, mtime, event_name, topic_names,
         window_start + INTERVAL 10 MINUTE AS arrival_ts
  FROM ranked_copies WHERE copy_no = 1)"""


def _board(rows: str, as_of: str, n: int = 10, days: int = 1, decay: float = 1.0,
           idle: int | None = 70, extra_select: str = "") -> str:
    """CTEs from topic rows ``rows`` to the final top-n select."""
    idle_rule = "TRUE" if idle is None else \
        f"(prev_arr IS NULL OR arrival_ts - prev_arr > INTERVAL {idle} MINUTE)"
    alive = "TRUE" if idle is None else f"l.last_seen >= p.as_of - INTERVAL {idle} MINUTE"
    same_session = "TRUE" if idle is None else "s.sid = l.sid"
    return f"""
params AS (
  SELECT as_of, CAST(epoch_ms(as_of) // 3600000 AS BIGINT) AS now_hour FROM ({as_of})),
cut AS (
  SELECT t.topic, t.weight, t.bucket, t.arrival_ts FROM {rows} t, params p WHERE t.arrival_ts <= p.as_of),
gaps AS (
  SELECT *, lag(arrival_ts) OVER (PARTITION BY topic ORDER BY arrival_ts) AS prev_arr FROM cut),
sess AS (
  SELECT *, sum(CASE WHEN {idle_rule} THEN 1 ELSE 0 END)
              OVER (PARTITION BY topic ORDER BY arrival_ts, prev_arr ROWS UNBOUNDED PRECEDING) AS sid
  FROM gaps),
last_sess AS (
  SELECT topic, max(sid) AS sid, max(arrival_ts) AS last_seen FROM sess GROUP BY topic),
live AS (
  SELECT s.*, l.last_seen FROM sess s JOIN last_sess l USING (topic), params p
  WHERE {same_session} AND {alive}),
scores AS (
  SELECT topic,
         CAST(trunc(round(sum(CASE WHEN bucket >= p.now_hour - 24 * {days} AND weight IS NOT NULL
                    THEN weight / pow(abs(p.now_hour - bucket) + 1, {float(decay)}) ELSE 0 END), 6)) AS BIGINT) AS trend,
         sum(CASE WHEN bucket >= p.now_hour - 24 * {days} THEN weight ELSE 0 END) AS total,
         min(arrival_ts) AS session_start, max(arrival_ts) AS last_seen, count(*) AS n_rows
  FROM live, params p GROUP BY topic),
board AS (
  SELECT p.as_of, CAST(row_number() OVER (ORDER BY trend DESC, topic) AS INTEGER) AS rank, topic, trend
  FROM scores, params p
  QUALIFY rank <= {n})"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


_LATEST = "SELECT as_of FROM latest"

DECODE_RSVPS_SQL = _with(DECODED_CTE) + """
SELECT feed_topic, feed_partition, msg_offset, arrival_ts, malformed, response, rsvp_id, mtime, guests,
       event_name, topic_names
FROM decoded"""

QUARANTINE_MALFORMED_SQL = _with(DECODED_CTE) + """
SELECT feed_topic, feed_partition, msg_offset, arrival_ts, value, reason FROM decoded WHERE malformed"""

FILTER_INTERESTED_SQL = _with(DECODED_CTE) + """
SELECT feed_topic, feed_partition, msg_offset, arrival_ts, rsvp_id, mtime, guests, response FROM interested"""

ATTENDEE_WEIGHT_SQL = _with(DECODED_CTE) + """
SELECT feed_topic, feed_partition, msg_offset, rsvp_id, guests, 1 + guests AS weight FROM interested"""

HOUR_BUCKET_SQL = _with(DECODED_CTE) + """
SELECT feed_topic, feed_partition, msg_offset, rsvp_id, mtime,
       CAST(trunc(mtime / 3600000.0) AS BIGINT) AS bucket,
       CAST(epoch_ms((SELECT as_of FROM latest)) // 3600000 AS BIGINT) AS now_hour
FROM interested"""

DEDUP_RSVPS_SQL = _with(DECODED_CTE) + """
SELECT feed_topic, feed_partition, msg_offset, arrival_ts, rsvp_id, mtime, guests FROM kept"""

INGEST_AUDIT_SQL = _with(DECODED_CTE) + """
SELECT (SELECT count(*) FROM decoded) AS messages,
       (SELECT count(*) FROM decoded WHERE malformed) AS malformed,
       (SELECT count(*) FROM interested) AS interested,
       (SELECT count(*) FROM kept) AS deduplicated"""

EXPLODE_TOPICS_SQL = _with(DECODED_CTE, _fanout_all("kept")) + """
SELECT feed_topic, feed_partition, msg_offset, pos, topic, rsvp_id, weight, bucket, arrival_ts FROM topic_rows"""

EXPLODE_TOPICS_FIRST_SQL = _with(DECODED_CTE, _fanout_first("kept")) + """
SELECT feed_topic, feed_partition, msg_offset, topic, rsvp_id, weight, bucket, arrival_ts FROM topic_rows"""

HOURLY_TOPIC_COUNTS_SQL = _with(DECODED_CTE, _fanout_all("kept")) + """
SELECT topic, bucket, CAST(sum(weight) AS BIGINT) AS count FROM topic_rows GROUP BY topic, bucket"""

# Every topic hour against the 168 hours before it, those without a count as zeros.
TOPIC_SURGES_SQL = f"""
WITH hourly AS ({HOURLY_TOPIC_COUNTS_SQL}),
span AS (
  SELECT epoch_ms(min(arrival_ts)) // 3600000 + 168 AS first, epoch_ms(max(arrival_ts)) // 3600000 AS last FROM rsvp_feed),
judged AS (
  SELECT topic, bucket, count FROM hourly, span WHERE count >= 10 AND bucket BETWEEN first AND last),
past AS (
  SELECT j.topic, j.bucket, any_value(j.count) AS now, avg(coalesce(h.count, 0)) AS usual,
         stddev_pop(coalesce(h.count, 0)) AS spread
  FROM judged j CROSS JOIN range(1, 169) AS back(hours)
  LEFT JOIN hourly h ON h.topic = j.topic AND h.bucket = j.bucket - back.hours
  GROUP BY j.topic, j.bucket)
SELECT topic, bucket, now AS count, usual FROM past WHERE now > usual + 3 * spread"""

MERGE_COUNTS_SQL = _with(DECODED_CTE, _fanout_all("kept")) + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY topic, rsvp_id
              ORDER BY arrival_ts, feed_topic, feed_partition, msg_offset, pos) AS id_no,
            row_number() OVER (PARTITION BY topic
              ORDER BY arrival_ts, feed_topic, feed_partition, msg_offset, pos) AS topic_no
  FROM topic_rows)
SELECT topic, CAST(sum(weight) FILTER (WHERE id_no = 1) AS BIGINT) AS weight,
       count(*) FILTER (WHERE id_no = 1) AS rsvps,
       max(bucket) FILTER (WHERE topic_no = 1) AS first_bucket,
       max(rsvp_id) FILTER (WHERE topic_no = 1) AS first_rsvp_id
FROM ordered GROUP BY topic"""

SLIDING_RSVPS_SQL = _with(DECODED_CTE, REPLAY_CTE) + """
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, rsvp_id, copies,
       feed_topic, feed_partition, msg_offset
FROM ranked_copies WHERE copy_no = 1"""

DECAY_WEIGHT_SQL = _with(DECODED_CTE, _fanout_all("kept")) + """,
hourly AS (SELECT DISTINCT topic, bucket FROM topic_rows),
now AS (SELECT CAST(epoch_ms(as_of) // 3600000 AS BIGINT) AS now_hour FROM latest)
SELECT topic, bucket, abs(now_hour - bucket) AS age, 1.0 / pow(abs(now_hour - bucket) + 1, 1.0) AS coefficient
FROM hourly, now"""

TRENDING_TOPICS_SQL = _with(DECODED_CTE, _fanout_all("kept"), _board("topic_rows", _LATEST)) + """
SELECT as_of, rank, topic, trend FROM board"""

TRENDING_TOPICS_NO_IDLE_SQL = _with(DECODED_CTE, _fanout_all("kept"),
                                    _board("topic_rows", _LATEST, idle=None)) + """
SELECT as_of, rank, topic, trend FROM board"""

POPULAR_TOPICS_SQL = _with(DECODED_CTE, _fanout_all("kept"), _board("topic_rows", _LATEST, decay=0.0)) + """
SELECT as_of, rank, topic, trend FROM board"""

TRENDING_TOPICS_FIRST_TOPIC_SQL = _with(DECODED_CTE, _fanout_first("kept"), _board("topic_rows", _LATEST)) + """
SELECT as_of, rank, topic, trend FROM board"""

TRENDING_TOPICS_REPLAY_SQL = _with(DECODED_CTE, REPLAY_CTE, _fanout_all("replayed"),
                                   _board("topic_rows", _LATEST)) + """
SELECT as_of, rank, topic, trend FROM board"""

TRENDING_TOPICS_LITERAL_SQL = _with(DECODED_CTE, REPLAY_CTE, _fanout_first("replayed"),
                                    _board("topic_rows", _LATEST)) + """
SELECT as_of, rank, topic, trend FROM board"""

TOPIC_TOTALS_SQL = _with(DECODED_CTE, _fanout_all("kept"), _board("topic_rows", _LATEST)) + """
SELECT topic, CAST(total AS BIGINT) AS total FROM scores"""

EXPIRE_IDLE_TOPICS_SQL = _with(DECODED_CTE, _fanout_all("kept"), _board("topic_rows", _LATEST)) + """
SELECT topic, session_start, last_seen, n_rows AS rows FROM scores"""

RENDER_LEADERBOARD_SQL = _with(DECODED_CTE, _fanout_all("kept"), _board("topic_rows", _LATEST)) + """
SELECT (SELECT as_of FROM latest) AS as_of,
       coalesce((SELECT string_agg(topic, chr(10) ORDER BY rank) FROM board), '') AS text"""

# -- saved state -------------------------------------------------------------------------

STATE_CTE = """
state AS (
  SELECT DISTINCT topic, bucket, count, CAST(last_seen AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_seen
  FROM topic_state)"""

TREND_SCORES_SQL = _with(STATE_CTE) + """
SELECT topic, CAST(trunc(round(coalesce(sum(CASE WHEN bucket IS NOT NULL AND count IS NOT NULL
         THEN count / pow(abs(494520 - bucket) + 1, 1.0) ELSE 0 END), 0), 6)) AS BIGINT) AS trend
FROM state GROUP BY topic"""

TOP_TOPICS_SQL = _with(STATE_CTE) + """,
scores AS (
  SELECT topic, CAST(trunc(round(coalesce(sum(CASE WHEN bucket IS NOT NULL AND count IS NOT NULL
           THEN count / pow(abs(494520 - bucket) + 1, 1.0) ELSE 0 END), 0), 6)) AS BIGINT) AS trend
  FROM state GROUP BY topic)
SELECT CAST(row_number() OVER (ORDER BY trend DESC, topic) AS INTEGER) AS rank, topic, trend
FROM scores QUALIFY rank <= 10"""

RETAIN_DAYS_SQL = _with(STATE_CTE) + """
SELECT topic, bucket, count, last_seen FROM state WHERE bucket >= 494520 - 24"""

SEED_TOPICS_SQL = _with(DECODED_CTE, _fanout_all("kept"), STATE_CTE) + """,
hourly AS (SELECT topic, bucket, sum(weight) AS count FROM topic_rows GROUP BY topic, bucket),
both_sides AS (SELECT topic, bucket, count FROM hourly UNION ALL SELECT topic, bucket, count FROM state),
summed AS (SELECT topic, bucket, CAST(coalesce(sum(count), 0) AS BIGINT) AS count FROM both_sides
           GROUP BY topic, bucket)
SELECT topic, bucket, count FROM summed s
WHERE bucket IS NOT NULL
   OR NOT EXISTS (SELECT 1 FROM summed o WHERE o.topic = s.topic AND o.bucket IS NOT NULL)"""

COMPACT_TOPIC_STATE_SQL = _with(STATE_CTE) + """,
latest_seen AS (SELECT topic, max(last_seen) AS last_seen FROM state GROUP BY topic),
live AS (SELECT * FROM latest_seen WHERE last_seen >= TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 70 MINUTE),
kept AS (
  SELECT s.topic, s.bucket, CAST(sum(s.count) AS BIGINT) AS count
  FROM state s JOIN live USING (topic)
  WHERE s.bucket >= 494520 - 24 GROUP BY s.topic, s.bucket)
SELECT l.topic, k.bucket, k.count, l.last_seen FROM live l LEFT JOIN kept k USING (topic)"""

# -- captures, requests, archive -----------------------------------------------------------

CAPTURE_CTE = """
capture AS (
  SELECT line_no,
         regexp_replace(regexp_replace(value, '^' || chr(65279), ''), chr(13) || '$', '') AS value
  FROM capture_lines)"""

READ_CAPTURE_LINES_SQL = _with(CAPTURE_CTE) + "SELECT line_no, value FROM capture"

CAPTURE_INGEST_AUDIT_SQL = _with(CAPTURE_CTE) + f""",
judged AS (SELECT value, {_REASON} AS reason FROM capture),
responses AS (
  SELECT reason, CASE WHEN reason IS NULL THEN coalesce(value ->> '$.response', 'no') END AS response FROM judged)
SELECT count(*) AS records, count(*) FILTER (WHERE reason IS NOT NULL) AS malformed,
       count(*) FILTER (WHERE reason IS NULL AND lower({_trim("response")}) = 'yes') AS interested
FROM responses"""

VALIDATE_BOARD_REQUESTS_SQL = """
SELECT request_id, reason IS NULL AS valid, reason FROM (
  SELECT request_id, CASE
    WHEN as_of IS NULL THEN 'as_of'
    WHEN top_n IS NULL OR top_n < 1 THEN 'top_n'
    WHEN days IS NULL OR days < 0 THEN 'days'
    WHEN decay IS NULL OR lower(CAST(decay AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf') THEN 'decay'
    WHEN fanout IS NULL OR lower(trim(fanout)) NOT IN ('all', 'first') THEN 'fanout'
    WHEN replay IS NULL THEN 'replay'
    WHEN idle_minutes < 0 THEN 'idle_minutes'
  END AS reason
  FROM board_requests)"""

ARCHIVE_CTE = f"""
arch AS (
  SELECT 'archive' AS feed_topic, 0 AS feed_partition, CAST(0 AS BIGINT) AS msg_offset,
         CAST(landed_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrival_ts, response, rsvp_id,
         CAST(coalesce(mtime, 0) AS BIGINT) AS mtime, CAST(coalesce(guests, 0) AS BIGINT) AS guests,
         coalesce(event.event_name, '') AS event_name,
         coalesce(list_transform("group".group_topics, lambda t: t.topic_name), CAST([] AS VARCHAR[])) AS topic_names
  FROM rsvp_archive
  WHERE lower({_trim('response')}) = 'yes'),
arch_marked AS (
  SELECT *, lag(arrival_ts) OVER (PARTITION BY rsvp_id ORDER BY arrival_ts, mtime, guests, event_name, topic_names)
           AS prev_arrival
  FROM arch),
arch_kept AS (
  SELECT * FROM arch_marked WHERE prev_arrival IS NULL OR arrival_ts - prev_arrival >= INTERVAL 10 MINUTE)"""

ARCHIVE_HOURLY_TOPIC_COUNTS_SQL = _with(ARCHIVE_CTE, _fanout_all("arch_kept")) + """
SELECT topic, bucket, CAST(sum(weight) AS BIGINT) AS count FROM topic_rows GROUP BY topic, bucket"""

ARCHIVE_TRENDING_TOPICS_SQL = _with(
    ARCHIVE_CTE, _fanout_all("arch_kept"),
    _board("topic_rows", "SELECT CAST(max(landed_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM rsvp_archive")
) + """
SELECT as_of, rank, topic, trend FROM board"""


def _history_cte() -> str:
    return f"""
pooled AS (
  SELECT feed_topic, feed_partition, msg_offset, arrival_ts, rsvp_id, mtime, guests, event_name, topic_names
  FROM arch
  UNION ALL
  SELECT feed_topic, feed_partition, msg_offset, arrival_ts, rsvp_id, mtime, guests, event_name, topic_names
  FROM interested),
pooled_cut AS (SELECT * FROM pooled WHERE arrival_ts <= TIMESTAMP '2026-06-01 06:00:00'),
pooled_marked AS (
  SELECT *, lag(arrival_ts) OVER (PARTITION BY rsvp_id
              ORDER BY arrival_ts, feed_topic, feed_partition, msg_offset, mtime, guests, event_name, topic_names)
              AS prev_arrival
  FROM pooled_cut),
pooled_kept AS (
  SELECT * FROM pooled_marked WHERE prev_arrival IS NULL OR arrival_ts - prev_arrival >= INTERVAL 10 MINUTE)"""


TRENDING_TOPICS_WITH_HISTORY_SQL = _with(
    DECODED_CTE, ARCHIVE_CTE, _history_cte(), _fanout_all("pooled_kept"),
    _board("topic_rows", "SELECT TIMESTAMP '2026-06-01 06:00:00' AS as_of")) + """
SELECT as_of, rank, topic, trend FROM board"""

_SEEDED_ROWS = f"""
seeded AS (
  SELECT topic, CASE WHEN bucket IS NOT NULL THEN count END AS weight,
         CASE WHEN count IS NOT NULL THEN bucket END AS bucket, last_seen AS arrival_ts
  FROM state
  UNION ALL
  SELECT topic, weight, bucket, arrival_ts FROM topic_rows)"""

TRENDING_TOPICS_RESUME_SQL = _with(DECODED_CTE, _fanout_all("kept"), STATE_CTE, _SEEDED_ROWS,
                                   _board("seeded", _LATEST)) + """
SELECT as_of, rank, topic, trend FROM board"""

UPSERT_TOPIC_STATE_SQL = _with(DECODED_CTE, _fanout_all("kept"), STATE_CTE, _SEEDED_ROWS,
                               _board("seeded", _LATEST)) + """,
hours AS (
  SELECT topic, bucket, CAST(sum(weight) AS BIGINT) AS count FROM live, params p
  WHERE bucket >= p.now_hour - 24 GROUP BY topic, bucket)
SELECT s.topic, h.bucket, h.count, s.last_seen FROM scores s LEFT JOIN hours h USING (topic)"""

TOPIC_SNAPSHOT_SQL = _with(DECODED_CTE, _fanout_all("kept"), _board("topic_rows", _LATEST)) + """,
hours AS (
  SELECT topic, bucket, CAST(sum(weight) AS BIGINT) AS count FROM live, params p
  WHERE bucket >= p.now_hour - 24 GROUP BY topic, bucket)
SELECT s.topic, h.bucket, h.count, s.last_seen FROM scores s LEFT JOIN hours h USING (topic)"""

REDELIVERY_AUDIT_SQL = _with(DECODED_CTE) + """,
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY rsvp_id
              ORDER BY arrival_ts, feed_topic, feed_partition, msg_offset) AS id_no
  FROM marked)
SELECT feed_topic, count(*) AS interested,
       count(*) FILTER (WHERE prev_arrival IS NOT NULL AND arrival_ts - prev_arrival < INTERVAL 10 MINUTE)
         AS dropped,
       count(*) FILTER (WHERE id_no > 1 AND (arrival_ts - prev_arrival >= INTERVAL 10 MINUTE)) AS recounted,
       count(DISTINCT rsvp_id) AS ids
FROM firsts GROUP BY feed_topic"""

# Query name -> statement.
REFERENCE_SQL = {
    "decode_rsvps": DECODE_RSVPS_SQL,
    "quarantine_malformed": QUARANTINE_MALFORMED_SQL,
    "filter_interested": FILTER_INTERESTED_SQL,
    "attendee_weight": ATTENDEE_WEIGHT_SQL,
    "hour_bucket": HOUR_BUCKET_SQL,
    "dedup_rsvps": DEDUP_RSVPS_SQL,
    "ingest_audit": INGEST_AUDIT_SQL,
    "explode_topics": EXPLODE_TOPICS_SQL,
    "explode_topics_first": EXPLODE_TOPICS_FIRST_SQL,
    "hourly_topic_counts": HOURLY_TOPIC_COUNTS_SQL,
    "topic_surges": TOPIC_SURGES_SQL,
    "merge_counts": MERGE_COUNTS_SQL,
    "sliding_rsvps": SLIDING_RSVPS_SQL,
    "decay_weight": DECAY_WEIGHT_SQL,
    "trending_topics": TRENDING_TOPICS_SQL,
    "trending_topics_no_idle": TRENDING_TOPICS_NO_IDLE_SQL,
    "popular_topics": POPULAR_TOPICS_SQL,
    "trending_topics_first_topic": TRENDING_TOPICS_FIRST_TOPIC_SQL,
    "trending_topics_replay": TRENDING_TOPICS_REPLAY_SQL,
    "trending_topics_literal": TRENDING_TOPICS_LITERAL_SQL,
    "topic_totals": TOPIC_TOTALS_SQL,
    "expire_idle_topics": EXPIRE_IDLE_TOPICS_SQL,
    "render_leaderboard": RENDER_LEADERBOARD_SQL,
    "trend_scores": TREND_SCORES_SQL,
    "top_topics": TOP_TOPICS_SQL,
    "retain_days": RETAIN_DAYS_SQL,
    "seed_topics": SEED_TOPICS_SQL,
    "compact_topic_state": COMPACT_TOPIC_STATE_SQL,
    "read_capture_lines": READ_CAPTURE_LINES_SQL,
    "capture_ingest_audit": CAPTURE_INGEST_AUDIT_SQL,
    "validate_board_requests": VALIDATE_BOARD_REQUESTS_SQL,
    "archive_hourly_topic_counts": ARCHIVE_HOURLY_TOPIC_COUNTS_SQL,
    "archive_trending_topics": ARCHIVE_TRENDING_TOPICS_SQL,
    "trending_topics_with_history": TRENDING_TOPICS_WITH_HISTORY_SQL,
    "trending_topics_resume": TRENDING_TOPICS_RESUME_SQL,
    "upsert_topic_state": UPSERT_TOPIC_STATE_SQL,
    "topic_snapshot": TOPIC_SNAPSHOT_SQL,
    "redelivery_audit": REDELIVERY_AUDIT_SQL,
}

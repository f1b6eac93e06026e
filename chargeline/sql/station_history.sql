-- Station status intervals written as one SQL statement over collector_polls,
-- station_snapshots and connector_snapshots. A station's status at a poll comes
-- from its connectors at that poll; runs of equal status within a segment of
-- successful polls form the intervals.
WITH attempts AS (
    SELECT DISTINCT ON (attempt_id) * FROM collector_polls
),
ok AS (
    SELECT network, attempt_id, observed_at FROM attempts WHERE ok AND observed_at IS NOT NULL
),
timeline AS (
    SELECT *,
           lag(observed_at) OVER w AS prev_poll_at,
           lead(observed_at) OVER w AS next_poll_at
    FROM ok
    WINDOW w AS (PARTITION BY network ORDER BY observed_at, attempt_id)
),
segmented AS (
    SELECT *,
           coalesce(epoch_us(next_poll_at) - epoch_us(observed_at) > 120000000, false) AS gap_after,
           sum(coalesce(epoch_us(observed_at) - epoch_us(prev_poll_at) > 120000000, false)::INT)
               OVER (PARTITION BY network ORDER BY observed_at, attempt_id ROWS UNBOUNDED PRECEDING) AS seg
    FROM timeline
),
plugs AS (
    SELECT attempt_id, station_id, status_code
    FROM (
        SELECT *, row_number() OVER (PARTITION BY attempt_id, connector_id ORDER BY item_pos DESC) AS rn
        FROM connector_snapshots
    ) WHERE rn = 1
),
flags AS (
    SELECT attempt_id, station_id,
           bool_or(status_code = '1') AS any_available,
           bool_or(status_code IN ('2', '6')) AS any_busy,
           bool_and(status_code = '4') AS all_maintenance,
           count(*) AS n
    FROM plugs GROUP BY attempt_id, station_id
),
obs AS (
    SELECT DISTINCT s.network, s.station_id, p.observed_at, p.seg, p.prev_poll_at,
           CASE WHEN f.any_available THEN 'available'
                WHEN f.any_busy THEN 'busy'
                WHEN f.n > 0 AND f.all_maintenance THEN 'maintenance'
                ELSE 'unknown' END AS status
    FROM station_snapshots s
    JOIN segmented p ON p.attempt_id = s.attempt_id
    LEFT JOIN flags f ON f.attempt_id = s.attempt_id AND f.station_id = s.station_id
),
starts AS (
    SELECT *,
           CASE WHEN lag(status) OVER w IS DISTINCT FROM status
                  OR lag(seg) OVER w IS DISTINCT FROM seg THEN 1 ELSE 0 END AS is_start
    FROM obs
    WINDOW w AS (PARTITION BY network, station_id ORDER BY observed_at)
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY network, station_id ORDER BY observed_at
                                  ROWS UNBOUNDED PRECEDING) AS run_no
    FROM starts
),
runs AS (
    SELECT network, station_id, run_no,
           min(observed_at) AS started_at,
           first(status ORDER BY observed_at) AS status,
           first(seg ORDER BY observed_at) AS seg,
           first(prev_poll_at ORDER BY observed_at) AS start_prev_poll_at
    FROM numbered
    GROUP BY network, station_id, run_no
),
with_next AS (
    SELECT *,
           lead(started_at) OVER w AS next_started_at,
           lead(start_prev_poll_at) OVER w AS next_prev_poll_at,
           lead(seg) OVER w AS next_seg
    FROM runs
    WINDOW w AS (PARTITION BY network, station_id ORDER BY started_at)
),
gaps AS (
    SELECT network, seg, observed_at AS p, next_poll_at AS t FROM segmented WHERE gap_after
),
closed AS (
    SELECT r.*, g.p, g.t, (r.next_started_at IS NOT NULL AND r.next_seg = r.seg) AS by_next
    FROM with_next r LEFT JOIN gaps g ON g.network = r.network AND g.seg = r.seg
)
SELECT network, station_id, started_at, status,
       CASE WHEN by_next THEN next_prev_poll_at WHEN p IS NOT NULL THEN p ELSE started_at END AS last_confirmed_at,
       CASE WHEN by_next THEN next_started_at WHEN p IS NOT NULL THEN p + INTERVAL 1 MICROSECOND END AS ended_at
FROM closed
UNION ALL
SELECT network, station_id, p + INTERVAL 1 MICROSECOND, 'unknown', t, t
FROM closed
WHERE NOT by_next AND p IS NOT NULL

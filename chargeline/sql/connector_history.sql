-- Connector status intervals written as one plain SQL query over the stored
-- tables (collector_polls, connector_snapshots), used to cross-check the
-- DataFrame implementation. Timestamps are UTC; 120 s is the gap threshold.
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
flagged_polls AS (
    SELECT *,
           coalesce(epoch_us(observed_at) - epoch_us(prev_poll_at) > 120000000, false) AS gap_before,
           coalesce(epoch_us(next_poll_at) - epoch_us(observed_at) > 120000000, false) AS gap_after
    FROM timeline
),
segmented AS (
    SELECT *,
           sum(gap_before::INT) OVER (PARTITION BY network ORDER BY observed_at, attempt_id
                                      ROWS UNBOUNDED PRECEDING) AS seg
    FROM flagged_polls
),
obs AS (
    SELECT s.network, s.connector_id, s.station_id, s.status_code, s.status_description,
           s.power_kw, s.price, s.state_of_battery, p.observed_at, p.seg, p.prev_poll_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY attempt_id, connector_id ORDER BY item_pos DESC) AS rn
        FROM connector_snapshots
    ) s
    JOIN segmented p ON p.attempt_id = s.attempt_id
    WHERE s.rn = 1
),
starts AS (
    SELECT *,
           CASE WHEN lag(status_code) OVER w IS DISTINCT FROM status_code
                  OR lag(seg) OVER w IS DISTINCT FROM seg THEN 1 ELSE 0 END AS is_start
    FROM obs
    WINDOW w AS (PARTITION BY network, connector_id ORDER BY observed_at)
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY network, connector_id ORDER BY observed_at
                                  ROWS UNBOUNDED PRECEDING) AS run_no
    FROM starts
),
runs AS (
    SELECT network, connector_id, run_no,
           min(observed_at) AS started_at,
           first(station_id ORDER BY observed_at) AS station_id,
           first(status_code ORDER BY observed_at) AS status_code,
           first(status_description ORDER BY observed_at) AS status_description,
           first(power_kw ORDER BY observed_at) AS power_kw,
           first(price ORDER BY observed_at) AS price,
           first(state_of_battery ORDER BY observed_at) AS first_battery,
           first(state_of_battery ORDER BY observed_at) FILTER (WHERE state_of_battery > 0) AS first_positive,
           last(state_of_battery ORDER BY observed_at) FILTER (WHERE state_of_battery > 0) AS last_positive,
           first(seg ORDER BY observed_at) AS seg,
           first(prev_poll_at ORDER BY observed_at) AS start_prev_poll_at
    FROM numbered
    GROUP BY network, connector_id, run_no
),
with_next AS (
    SELECT *,
           lead(started_at) OVER w AS next_started_at,
           lead(start_prev_poll_at) OVER w AS next_prev_poll_at,
           lead(seg) OVER w AS next_seg
    FROM runs
    WINDOW w AS (PARTITION BY network, connector_id ORDER BY started_at)
),
gaps AS (
    SELECT network, seg, observed_at AS p, next_poll_at AS t FROM segmented WHERE gap_after
),
closed AS (
    SELECT r.*, g.p, g.t,
           (r.next_started_at IS NOT NULL AND r.next_seg = r.seg) AS by_next
    FROM with_next r LEFT JOIN gaps g ON g.network = r.network AND g.seg = r.seg
)
SELECT network, connector_id, started_at, station_id, status_code,
       CASE status_code WHEN '1' THEN 'available' WHEN '2' THEN 'busy' WHEN '4' THEN 'maintenance'
                        WHEN '6' THEN 'charging' ELSE 'unknown' END AS status,
       status_description, power_kw, price,
       CASE WHEN first_battery IS NULL OR first_battery = 0 THEN coalesce(first_positive, first_battery)
            ELSE first_battery END AS battery_at_start,
       coalesce(last_positive, first_battery) AS battery_at_end,
       'observed_at_interval_start' AS metadata_basis,
       CASE WHEN by_next THEN next_prev_poll_at WHEN p IS NOT NULL THEN p ELSE started_at END AS last_confirmed_at,
       CASE WHEN by_next THEN next_started_at WHEN p IS NOT NULL THEN p + INTERVAL 1 MICROSECOND END AS ended_at
FROM closed
UNION ALL
SELECT network, connector_id, p + INTERVAL 1 MICROSECOND, station_id, 'collector_offline', 'unknown',
       'Collector unavailable between successful polls', NULL, NULL, NULL, NULL,
       'automatic_collector_gap', t, t
FROM closed
WHERE NOT by_next AND p IS NOT NULL

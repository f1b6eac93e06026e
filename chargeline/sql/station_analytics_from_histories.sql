-- All-history station figures from the two interval histories, written as plain
-- SQL over the views station_intervals, connector_intervals and collector_polls.
-- Each interval is credited with the time between the midpoints to its
-- neighbouring polls; open intervals run to the network's last success.
WITH state AS (
    SELECT network, max(observed_at) FILTER (WHERE ok) AS last_success_at
    FROM (SELECT DISTINCT ON (attempt_id) * FROM collector_polls) GROUP BY network
),
station_rows AS (
    SELECT i.*, s.last_success_at,
           lag(i.last_confirmed_at) OVER (PARTITION BY i.network, i.station_id ORDER BY i.started_at) AS p
    FROM station_intervals i LEFT JOIN state s USING (network)
),
station_bounds AS (
    SELECT network, station_id,
           CASE WHEN status IN ('available', 'busy', 'maintenance') THEN status ELSE 'unknown' END AS status,
           CASE WHEN p IS NULL THEN started_at
                ELSE make_timestamp(epoch_us(p) + (epoch_us(started_at) - epoch_us(p)) // 2) END AS est_start,
           CASE WHEN ended_at IS NULL THEN coalesce(last_success_at, last_confirmed_at)
                ELSE make_timestamp(epoch_us(last_confirmed_at)
                                    + (epoch_us(ended_at) - epoch_us(last_confirmed_at)) // 2) END AS est_end
    FROM station_rows
),
per_station AS (
    SELECT network, station_id,
           sum(CASE WHEN status = 'available' THEN h ELSE 0 END) AS available_hours,
           sum(CASE WHEN status = 'busy' THEN h ELSE 0 END) AS busy_hours,
           sum(CASE WHEN status = 'maintenance' THEN h ELSE 0 END) AS maintenance_hours,
           sum(CASE WHEN status = 'unknown' THEN h ELSE 0 END) AS unknown_hours,
           count(*) FILTER (WHERE status = 'busy') AS busy_events,
           min(est_start) AS observation_start, max(est_end) AS observation_end
    FROM (SELECT *, (epoch_us(est_end) - epoch_us(est_start)) / 3.6e9 AS h FROM station_bounds)
    GROUP BY network, station_id
),
connector_rows AS (
    SELECT i.*, s.last_success_at,
           lag(i.last_confirmed_at) OVER (PARTITION BY i.network, i.connector_id ORDER BY i.started_at) AS p
    FROM connector_intervals i LEFT JOIN state s USING (network)
),
charging AS (
    SELECT network, station_id, coalesce(power_kw, 0) AS kw, coalesce(price, 0) AS price,
           (epoch_us(CASE WHEN ended_at IS NULL THEN coalesce(last_success_at, last_confirmed_at)
                          ELSE make_timestamp(epoch_us(last_confirmed_at)
                                              + (epoch_us(ended_at) - epoch_us(last_confirmed_at)) // 2) END)
            - epoch_us(CASE WHEN p IS NULL THEN started_at
                            ELSE make_timestamp(epoch_us(p) + (epoch_us(started_at) - epoch_us(p)) // 2) END))
           / 3.6e9 AS h
    FROM connector_rows WHERE status = 'charging'
),
energy AS (
    SELECT network, station_id, sum(h) AS charging_hours, sum(h * kw) AS energy, sum(h * kw * price) AS revenue
    FROM charging GROUP BY network, station_id
),
stations AS (
    SELECT DISTINCT network, station_id FROM station_intervals
),
joined AS (
    SELECT s.network, s.station_id,
           coalesce(p.available_hours, 0) AS a, coalesce(p.busy_hours, 0) AS b,
           coalesce(p.maintenance_hours, 0) AS m, coalesce(p.unknown_hours, 0) AS u,
           coalesce(p.busy_events, 0) AS busy_events, p.observation_start, p.observation_end,
           coalesce(e.charging_hours, 0) AS charging_hours, coalesce(e.energy, 0) AS energy,
           coalesce(e.revenue, 0) AS revenue
    FROM stations s
    LEFT JOIN per_station p USING (network, station_id)
    LEFT JOIN energy e USING (network, station_id)
)
SELECT network, station_id,
       round(a, 6) AS available_hours, round(b, 6) AS busy_hours, round(m, 6) AS maintenance_hours,
       round(u, 6) AS unknown_hours, round(a + b + m + u, 6) AS observed_hours, round(a + b + m, 6) AS known_hours,
       round(CASE WHEN a + b + m + u = 0 THEN 0 ELSE (a + b + m) / (a + b + m + u) END, 6) AS coverage_percent,
       round(CASE WHEN a + b + m = 0 THEN 0 ELSE b / (a + b + m) END, 6) AS busy_percent,
       busy_events::BIGINT AS busy_events,
       round(charging_hours, 6) AS charging_hours,
       round(energy, 6) AS rated_energy_ceiling_kwh,
       round(revenue, 6) AS rated_power_revenue_ceiling,
       observation_start, observation_end
FROM joined

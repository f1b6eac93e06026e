-- Per-station figures over each network's last 24 observed hours, written as
-- plain SQL over the views station_intervals, connector_intervals and
-- collector_polls. Midpoint bounds are computed over the whole history, then
-- clipped to the window that ends at the network's last successful poll.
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
           epoch_us(CASE WHEN p IS NULL THEN started_at
                ELSE make_timestamp(epoch_us(p) + (epoch_us(started_at) - epoch_us(p)) // 2) END) AS s_us,
           epoch_us(CASE WHEN ended_at IS NULL THEN coalesce(last_success_at, last_confirmed_at)
                ELSE make_timestamp(epoch_us(last_confirmed_at)
                                    + (epoch_us(ended_at) - epoch_us(last_confirmed_at)) // 2) END) AS e_us
    FROM station_rows
),
windows AS (
    SELECT b.network, epoch_us(s.last_success_at) AS we,
           greatest(min(b.s_us), epoch_us(s.last_success_at) - 24 * 3600000000) AS ws
    FROM station_bounds b JOIN state s USING (network)
    GROUP BY b.network, s.last_success_at
),
station_clipped AS (
    SELECT b.network, b.station_id, b.status,
           (least(b.e_us, w.we) - greatest(b.s_us, w.ws)) / 3.6e9 AS h
    FROM station_bounds b JOIN windows w USING (network)
    WHERE least(b.e_us, w.we) > greatest(b.s_us, w.ws)
),
per_station AS (
    SELECT network, station_id,
           sum(CASE WHEN status = 'available' THEN h ELSE 0 END) AS a,
           sum(CASE WHEN status = 'busy' THEN h ELSE 0 END) AS b,
           sum(CASE WHEN status = 'maintenance' THEN h ELSE 0 END) AS m,
           sum(CASE WHEN status = 'unknown' THEN h ELSE 0 END) AS u,
           count(*) FILTER (WHERE status = 'busy') AS busy_intervals
    FROM station_clipped GROUP BY network, station_id
),
connector_rows AS (
    SELECT i.*, s.last_success_at,
           lag(i.last_confirmed_at) OVER (PARTITION BY i.network, i.connector_id ORDER BY i.started_at) AS p
    FROM connector_intervals i LEFT JOIN state s USING (network)
),
charging AS (
    SELECT c.network, c.station_id, coalesce(c.power_kw, 0) AS kw, coalesce(c.price, 0) AS price,
           (least(epoch_us(CASE WHEN c.ended_at IS NULL THEN coalesce(c.last_success_at, c.last_confirmed_at)
                                ELSE make_timestamp(epoch_us(c.last_confirmed_at)
                                     + (epoch_us(c.ended_at) - epoch_us(c.last_confirmed_at)) // 2) END), w.we)
            - greatest(epoch_us(CASE WHEN c.p IS NULL THEN c.started_at
                                     ELSE make_timestamp(epoch_us(c.p)
                                          + (epoch_us(c.started_at) - epoch_us(c.p)) // 2) END), w.ws)) / 3.6e9 AS h
    FROM connector_rows c JOIN windows w USING (network)
    WHERE c.status = 'charging'
),
energy AS (
    SELECT network, station_id, sum(h) AS ch, sum(h * kw) AS e, sum(h * kw * price) AS r
    FROM charging WHERE h > 0 GROUP BY network, station_id
),
stations AS (
    SELECT DISTINCT network, station_id FROM station_intervals
),
j AS (
    SELECT s.network, s.station_id, coalesce(p.a, 0) AS a, coalesce(p.b, 0) AS b, coalesce(p.m, 0) AS m,
           coalesce(p.u, 0) AS u, coalesce(p.busy_intervals, 0) AS busy_intervals, coalesce(e.ch, 0) AS ch,
           coalesce(e.e, 0) AS e, coalesce(e.r, 0) AS r
    FROM stations s LEFT JOIN per_station p USING (network, station_id) LEFT JOIN energy e USING (network, station_id)
)
SELECT network, station_id,
       round(a + b + m + u, 6) AS observed_hours, round(a + b + m, 6) AS known_hours, round(b, 6) AS busy_hours,
       round(a, 6) AS available_hours, round(m, 6) AS maintenance_hours, round(u, 6) AS unknown_hours,
       round(CASE WHEN a + b + m + u = 0 THEN 0 ELSE (a + b + m) / (a + b + m + u) END, 6) AS coverage_percent,
       round(CASE WHEN a + b + m = 0 THEN 0 ELSE b / (a + b + m) END, 6) AS busy_percent,
       busy_intervals::BIGINT AS busy_intervals, round(ch, 6) AS charging_hours,
       round(e, 6) AS rated_energy_ceiling_kwh, CASE WHEN e > 0 THEN round(r / e, 6) END AS weighted_price,
       round(r * 0.5, 6) AS scenario_revenue
FROM j

-- All-history connector figures from the connector interval history, written as
-- plain SQL over the views connector_intervals and collector_polls.
WITH state AS (
    SELECT network, max(observed_at) FILTER (WHERE ok) AS last_success_at
    FROM (SELECT DISTINCT ON (attempt_id) * FROM collector_polls) GROUP BY network
),
rows_with_prev AS (
    SELECT i.*, s.last_success_at,
           lag(i.last_confirmed_at) OVER (PARTITION BY i.network, i.connector_id ORDER BY i.started_at) AS p
    FROM connector_intervals i LEFT JOIN state s USING (network)
),
hours AS (
    SELECT network, connector_id, battery_at_start, battery_at_end,
           coalesce(power_kw, 0) AS kw, coalesce(price, 0) AS price,
           CASE WHEN status IN ('available', 'busy', 'charging', 'maintenance') THEN status ELSE 'unknown' END
               AS status,
           (epoch_us(CASE WHEN ended_at IS NULL THEN coalesce(last_success_at, last_confirmed_at)
                          ELSE make_timestamp(epoch_us(last_confirmed_at)
                                              + (epoch_us(ended_at) - epoch_us(last_confirmed_at)) // 2) END)
            - epoch_us(CASE WHEN p IS NULL THEN started_at
                            ELSE make_timestamp(epoch_us(p) + (epoch_us(started_at) - epoch_us(p)) // 2) END))
           / 3.6e9 AS h
    FROM rows_with_prev
),
per AS (
    SELECT network, connector_id,
           sum(CASE WHEN status = 'available' THEN h ELSE 0 END) AS a,
           sum(CASE WHEN status = 'busy' THEN h ELSE 0 END) AS b,
           sum(CASE WHEN status = 'charging' THEN h ELSE 0 END) AS c,
           sum(CASE WHEN status = 'maintenance' THEN h ELSE 0 END) AS m,
           sum(CASE WHEN status = 'unknown' THEN h ELSE 0 END) AS u,
           count(*) FILTER (WHERE status = 'busy') AS busy_events,
           count(*) FILTER (WHERE status = 'charging') AS charging_events,
           sum(CASE WHEN status = 'charging' THEN h * kw ELSE 0 END) AS energy,
           sum(CASE WHEN status = 'charging' THEN h * kw * price ELSE 0 END) AS revenue,
           avg(battery_at_start) FILTER (WHERE status = 'charging' AND battery_at_start > 0) AS b_in,
           avg(battery_at_end) FILTER (WHERE status = 'charging' AND battery_at_end > 0) AS b_out
    FROM hours GROUP BY network, connector_id
)
SELECT network, connector_id,
       round(a, 6) AS available_hours, round(b, 6) AS busy_hours, round(c, 6) AS charging_hours,
       round(m, 6) AS maintenance_hours, round(u, 6) AS unknown_hours,
       round(a + b + c + m + u, 6) AS observed_hours, round(a + b + c + m, 6) AS known_hours,
       round(CASE WHEN a + b + c + m = 0 THEN 0 ELSE (b + c) / (a + b + c + m) END, 6) AS busy_percent,
       round(CASE WHEN a + b + c + m = 0 THEN 0 ELSE c / (a + b + c + m) END, 6) AS charging_percent,
       busy_events::BIGINT AS busy_events, charging_events::BIGINT AS cars_served,
       round(energy, 6) AS rated_energy_ceiling_kwh, round(revenue, 6) AS rated_power_revenue_ceiling,
       CASE WHEN energy > 0 THEN round(revenue / energy, 6) END AS energy_weighted_price,
       round(b_in, 6) AS avg_battery_at_start, round(b_out, 6) AS avg_battery_at_end,
       round(b_out - b_in, 6) AS avg_battery_gain
FROM per

-- The trailing 24-hour charging summary up to 2026-05-08 00:00 UTC, written as
-- plain SQL over the views connector_intervals, current_connectors and
-- collector_polls. Raw interval bounds are clipped to the window.
WITH bounds AS (
    SELECT TIMESTAMPTZ '2026-05-07 00:00:00+00' AS ws, TIMESTAMPTZ '2026-05-08 00:00:00+00' AS we
),
clipped AS (
    SELECT i.network, i.started_at, coalesce(i.power_kw, 0) AS kw, upper(c.connector_type_group) AS grp,
           greatest(i.started_at, b.ws) AS cs, least(coalesce(i.ended_at, b.we), b.we) AS ce,
           (i.started_at >= b.ws AND i.started_at < b.we) AS started_in
    FROM connector_intervals i
    CROSS JOIN bounds b
    LEFT JOIN current_connectors c ON c.network = i.network AND c.connector_id = i.connector_id
    WHERE i.status = 'charging'
),
kept AS (
    SELECT *, (epoch_us(ce) - epoch_us(cs)) / 3.6e9 AS h FROM clipped WHERE ce > cs
),
per AS (
    SELECT network, count(*) FILTER (WHERE started_in) AS cars, sum(h) AS total,
           sum(CASE WHEN grp = 'AC' THEN h ELSE 0 END) AS ac_h, sum(CASE WHEN grp = 'DC' THEN h ELSE 0 END) AS dc_h,
           sum(CASE WHEN grp = 'AC' THEN h * kw ELSE 0 END) AS ac_e, sum(CASE WHEN grp = 'DC' THEN h * kw ELSE 0 END) AS dc_e
    FROM kept GROUP BY network
),
networks AS (
    SELECT DISTINCT network FROM collector_polls
)
SELECT n.network, b.ws AS window_start, b.we AS window_end,
       coalesce(p.cars, 0)::BIGINT AS cars_served,
       round(coalesce(p.total, 0), 2) AS charging_hours,
       round(coalesce(p.ac_h, 0), 2) AS ac_hours, round(coalesce(p.dc_h, 0), 2) AS dc_hours,
       round(coalesce(p.ac_e, 0), 1) AS ac_kwh, round(coalesce(p.dc_e, 0), 1) AS dc_kwh,
       CASE WHEN coalesce(p.cars, 0) > 0 THEN round(p.total * 60 / p.cars, 1) END AS average_session_minutes
FROM networks n CROSS JOIN bounds b LEFT JOIN per p USING (network)

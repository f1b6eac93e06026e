-- Charging sessions of the feed-B and feed-C poll logs in the 24 hours up to
-- 2026-05-08 00:00 UTC, written as plain SQL over the views poll_logs and networks.
WITH lines AS (
    SELECT min(line_id) AS line_id, network, line FROM poll_logs GROUP BY network, line
),
good AS (
    SELECT l.line_id, l.network, n.payload_shape AS shape,
           try_cast(json_extract_string(l.line, '$.polled_at') AS TIMESTAMPTZ) AS polled_at,
           json_extract(l.line, '$.connectors') AS conns
    FROM lines l JOIN networks n USING (network)
    WHERE n.payload_shape IN ('B', 'C') AND json_valid(l.line) AND json_type(l.line::JSON) = 'OBJECT'
      AND json_type(json_extract(l.line, '$.connectors')) = 'ARRAY'
      AND regexp_matches(json_extract_string(l.line, '$.polled_at'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$')
),
elements AS (
    SELECT g.line_id, g.network, g.shape, g.polled_at, p.pos,
           json_extract(g.conns, '$[' || p.pos || ']') AS el
    FROM good g, LATERAL (SELECT unnest(range(json_array_length(g.conns)::BIGINT)) AS pos) p
),
typed AS (
    SELECT line_id, network, shape, polled_at, pos, el::VARCHAR AS content,
           json_extract_string(el, '$.connector_id') AS connector_id,
           json_extract_string(el, '$.station_id') AS station_id,
           json_extract_string(el, '$.station_name') AS station_name,
           json_extract_string(el, '$.address') AS address,
           json_extract_string(el, '$.connector_type') AS connector_type,
           CASE WHEN shape = 'B' THEN lower(json_extract_string(el, '$.status'))
                ELSE json_extract_string(el, '$.status') END AS status,
           try_cast(json_extract_string(el, '$.power_kw') AS DOUBLE) AS power_kw,
           try_cast(json_extract_string(el, '$.price') AS DOUBLE) AS price,
           try_cast(json_extract_string(el, '$.active_charge_percent') AS DOUBLE) AS battery
    FROM elements
    WHERE json_type(el) = 'OBJECT'
),
distinct_elements AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY network, polled_at, content ORDER BY line_id, pos) AS copy
        FROM typed WHERE connector_id IS NOT NULL AND connector_id <> ''
    ) WHERE copy = 1
),
in_window AS (
    SELECT * FROM distinct_elements
    WHERE polled_at >= TIMESTAMPTZ '2026-05-07 00:00:00+00' AND polled_at <= TIMESTAMPTZ '2026-05-08 00:00:00+00'
),
one_per_poll AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY network, connector_id, polled_at ORDER BY line_id DESC, pos DESC) AS k
        FROM in_window
    ) WHERE k = 1
),
flagged AS (
    SELECT *,
           coalesce(CASE WHEN shape = 'B' THEN contains(lower(status), 'charg') ELSE status = 'charging' END, false)
               AS charging,
           lag(polled_at) OVER w AS prev_at, lead(polled_at) OVER w AS next_at,
           first_value(station_id) OVER w1 AS f_station_id, first_value(station_name) OVER w1 AS f_station_name,
           first_value(address) OVER w1 AS f_address, first_value(connector_type) OVER w1 AS f_connector_type,
           first_value(power_kw) OVER w1 AS f_power_kw, first_value(price) OVER w1 AS f_price
    FROM one_per_poll
    WINDOW w AS (PARTITION BY network, connector_id ORDER BY polled_at),
           w1 AS (PARTITION BY network, connector_id ORDER BY polled_at
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
starts AS (
    SELECT *, CASE WHEN charging AND NOT coalesce(lag(charging) OVER w, false) THEN 1 ELSE 0 END AS s
    FROM flagged WINDOW w AS (PARTITION BY network, connector_id ORDER BY polled_at)
),
runs AS (
    SELECT *, sum(s) OVER (PARTITION BY network, connector_id ORDER BY polled_at ROWS UNBOUNDED PRECEDING) AS run
    FROM starts
),
sessions AS (
    SELECT network, connector_id, run,
           arg_min(polled_at, polled_at) AS first_at, arg_min(prev_at, polled_at) AS before_at,
           arg_max(polled_at, polled_at) AS last_at, arg_max(next_at, polled_at) AS after_at,
           count(*) AS charging_polls,
           arg_min(battery, polled_at) FILTER (WHERE battery > 0) AS battery_in,
           arg_max(battery, polled_at) FILTER (WHERE battery > 0) AS battery_out,
           any_value(f_station_id) AS station_id, any_value(f_station_name) AS station_name,
           any_value(f_address) AS address, any_value(f_connector_type) AS connector_type,
           any_value(f_power_kw) AS power_kw, any_value(f_price) AS price
    FROM runs WHERE charging GROUP BY network, connector_id, run
),
edges AS (
    SELECT *,
           CASE WHEN before_at IS NULL THEN first_at
                ELSE make_timestamp(epoch_us(before_at) + (epoch_us(first_at) - epoch_us(before_at)) // 2)
                     AT TIME ZONE 'UTC' END AS session_start,
           CASE WHEN after_at IS NULL THEN last_at
                ELSE make_timestamp(epoch_us(last_at) + (epoch_us(after_at) - epoch_us(last_at)) // 2)
                     AT TIME ZONE 'UTC' END AS session_end
    FROM sessions
)
SELECT network, connector_id, session_start, session_end,
       round((epoch_us(session_end) - epoch_us(session_start)) / 3.6e9, 3) AS duration_hours,
       charging_polls::BIGINT AS charging_polls, battery_in, battery_out, station_id, station_name, address,
       connector_type, power_kw, price, coalesce(power_kw >= 50, false) AS is_dc
FROM edges

-- Poll cadence of the feed-B and feed-C poll logs in the 24 hours up to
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
)
SELECT n.network, count(DISTINCT w.polled_at)::BIGINT AS polls, min(w.polled_at) AS first_poll,
       max(w.polled_at) AS last_poll,
       CASE WHEN count(DISTINCT w.polled_at) >= 2
            THEN (epoch_us(max(w.polled_at)) - epoch_us(min(w.polled_at))) / 1e6 / (count(DISTINCT w.polled_at) - 1)
            ELSE 30.0 END AS cadence_seconds
FROM networks n LEFT JOIN in_window w USING (network)
WHERE n.payload_shape IN ('B', 'C')
GROUP BY n.network

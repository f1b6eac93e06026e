-- Latest attributes per connector and the start of their final unchanged stretch
-- (collector_polls, connector_snapshots).
WITH ok AS (
    SELECT DISTINCT ON (attempt_id) attempt_id, observed_at FROM collector_polls WHERE ok AND observed_at IS NOT NULL
),
obs AS (
    SELECT s.network, s.connector_id, o.observed_at, s.station_id, s.evse_id, s.connector_number, s.connector_type,
           s.connector_type_group, s.power_kw, s.price, s.status_code, s.status_description, s.state_of_battery,
           s.is_preparing
    FROM (
        SELECT *, row_number() OVER (PARTITION BY attempt_id, connector_id ORDER BY item_pos DESC) AS rn
        FROM connector_snapshots
    ) s JOIN ok o USING (attempt_id)
    WHERE s.rn = 1
),
flagged AS (
    SELECT *,
           lag(row(station_id, evse_id, connector_number, connector_type, connector_type_group, power_kw, price,
                   status_code, status_description, state_of_battery, is_preparing))
               OVER (PARTITION BY network, connector_id ORDER BY observed_at) AS prev_attrs,
           row(station_id, evse_id, connector_number, connector_type, connector_type_group, power_kw, price,
               status_code, status_description, state_of_battery, is_preparing) AS attrs,
           row_number() OVER (PARTITION BY network, connector_id ORDER BY observed_at DESC) AS newest
    FROM obs
)
SELECT network, connector_id, station_id, evse_id, connector_number, connector_type, connector_type_group,
       power_kw, price, status_code,
       CASE status_code WHEN '1' THEN 'available' WHEN '2' THEN 'busy' WHEN '4' THEN 'maintenance'
                        WHEN '6' THEN 'charging' ELSE 'unknown' END AS status,
       status_description, state_of_battery, is_preparing,
       (SELECT max(f2.observed_at) FROM flagged f2
        WHERE f2.network = f.network AND f2.connector_id = f.connector_id
          AND (f2.prev_attrs IS NULL OR f2.prev_attrs IS DISTINCT FROM f2.attrs)) AS updated_at
FROM flagged f
WHERE newest = 1

-- Devices that two campaigns have both reached.
WITH reached AS (
    SELECT DISTINCT mediaplan_id, hash_ifa FROM tracking_log WHERE event_type = 'impression' AND hash_ifa IS NOT NULL
),
sizes AS (SELECT mediaplan_id, count(*) AS devices FROM reached GROUP BY mediaplan_id)
SELECT a.mediaplan_id AS campaign_a, b.mediaplan_id AS campaign_b, count(*) AS shared_devices,
       any_value(sa.devices) AS devices_a, any_value(sb.devices) AS devices_b,
       count(*) / least(any_value(sa.devices), any_value(sb.devices)) AS overlap
FROM reached a
JOIN reached b ON a.hash_ifa = b.hash_ifa AND a.mediaplan_id < b.mediaplan_id
JOIN sizes sa ON sa.mediaplan_id = a.mediaplan_id
JOIN sizes sb ON sb.mediaplan_id = b.mediaplan_id
GROUP BY a.mediaplan_id, b.mediaplan_id

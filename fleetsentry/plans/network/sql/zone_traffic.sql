WITH contacts AS (
    SELECT agent_ip, regexp_replace(remote_address, ':[^:]*$', '') AS remote_host
    FROM telemetry WHERE event_type = 'network_connection'
), addresses AS (
    SELECT agent_ip AS address FROM contacts
    UNION SELECT remote_host FROM contacts
    UNION SELECT split_part(cidr, '/', 1) FROM network_zones
), octets AS (
    SELECT address, [try_cast(part AS BIGINT) FOR part IN string_split(address, '.')] AS octet
    FROM addresses WHERE regexp_full_match(address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
), numbers AS (
    SELECT address, ((octet[1] * 256 + octet[2]) * 256 + octet[3]) * 256 + octet[4] AS number
    FROM octets WHERE list_max(octet) <= 255
), blocks AS (
    SELECT zone_id, zone_name, number AS base,
        32 - try_cast(regexp_extract(cidr, '^[^/]*/([0-9]+)$', 1) AS INT) AS host_bits
    FROM network_zones JOIN numbers ON address = split_part(cidr, '/', 1)
    WHERE zone_name IS NOT NULL AND host_bits >= 0
), zones AS (
    SELECT address, first(zone_name ORDER BY host_bits, zone_id) AS zone_name
    FROM numbers JOIN blocks ON (number >> host_bits) = (base >> host_bits)
    GROUP BY address
)
SELECT coalesce(near.zone_name, 'unknown') AS from_zone,
    coalesce(far.zone_name, 'unknown') AS to_zone,
    count(*) AS n_events, count(DISTINCT agent_ip) AS n_hosts
FROM contacts
LEFT JOIN zones near ON near.address = agent_ip
LEFT JOIN zones far ON far.address = remote_host
GROUP BY ALL

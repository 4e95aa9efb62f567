SELECT blockface, count(*) AS row_count, coalesce(blockface, 'UNKNOWN ADDRESS') AS address
FROM parking_inventory_policies
GROUP BY ALL

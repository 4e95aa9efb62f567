SELECT
    latlng,
    count(*) AS row_count,
    coalesce(json_type(try_cast(latlng AS JSON)) = 'OBJECT', false) AS is_object
FROM parking_inventory_policies
GROUP BY ALL

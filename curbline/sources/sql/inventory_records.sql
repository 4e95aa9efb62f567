-- uses: feed_records
SELECT
    row_id,
    record ->> 'spaceid' AS spaceid,
    record ->> 'blockface' AS blockface,
    record ->> 'metertype' AS metertype,
    record ->> 'ratetype' AS ratetype,
    record ->> 'raterange' AS raterange,
    record ->> 'timelimit' AS timelimit,
    record ->> 'latlng' AS latlng
FROM feed_records
WHERE dataset = 'parking_inventory_policies'

SELECT spaceid, run_id FROM parking_inventory_policies
UNION ALL SELECT spaceid, run_id FROM meter_occupancy

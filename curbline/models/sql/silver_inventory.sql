SELECT * EXCLUDE (run_id) FROM parking_inventory_policies

SELECT * EXCLUDE (run_id) FROM parking_inventory_policies QUALIFY run_id = max(run_id) OVER ()

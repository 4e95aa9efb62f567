SELECT * FROM meter_occupancy

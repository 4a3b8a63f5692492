SELECT seq, shard, id, current_temp, status, ts FROM sensor_readings

SELECT * FROM dim_shippers

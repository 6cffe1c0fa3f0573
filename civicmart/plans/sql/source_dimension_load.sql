SELECT * FROM dim_source

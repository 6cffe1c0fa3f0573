SELECT * FROM dim_request_detail

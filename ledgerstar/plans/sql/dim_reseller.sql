SELECT * FROM dim_reseller

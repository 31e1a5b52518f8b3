SELECT sales_header_id, date, channel_id, store_id, customer_id, reseller_id, created_date,
       created_by, modified_date, modified_by
FROM hdr

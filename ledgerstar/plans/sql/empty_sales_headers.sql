SELECT sales_header_id, date, store_id, channel_id FROM hdr
WHERE sales_header_id NOT IN (SELECT sales_header_id FROM sales_detail
                              WHERE sales_header_id IS NOT NULL)

SELECT d.sales_detail_id, h.sales_header_id, h.date
FROM hdr h JOIN dtl d ON d.sales_header_id = h.sales_header_id
WHERE h.date IS NULL OR year(h.date) NOT IN (13, 14)

SELECT channel_name, lines, CAST(count(*) AS BIGINT) AS header_count
FROM (SELECT sales_header_id, channel_name, CAST(count(*) AS BIGINT) AS lines
      FROM sales GROUP BY sales_header_id, channel_name)
GROUP BY channel_name, lines

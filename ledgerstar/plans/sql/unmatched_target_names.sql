, parties AS (
  SELECT store_name AS p FROM dim_store WHERE store_key > 0
  UNION SELECT reseller_name FROM dim_reseller WHERE reseller_key > 0
), channels AS (
  SELECT DISTINCT replace(channel_name, '-', '') AS c FROM dim_channel WHERE channel_key > 0
), t AS (SELECT DISTINCT year, channel_name, target_name FROM sales_target)
SELECT t.year, t.channel_name, t.target_name,
       t.target_name IN (SELECT p FROM parties WHERE p IS NOT NULL) AND t.target_name IS NOT NULL
         AS party_matched,
       t.channel_name IN (SELECT c FROM channels WHERE c IS NOT NULL) AND t.channel_name IS NOT NULL
         AS channel_matched
FROM t
WHERE NOT (t.target_name IN (SELECT p FROM parties WHERE p IS NOT NULL) AND t.target_name IS NOT NULL)
   OR NOT (t.channel_name IN (SELECT c FROM channels WHERE c IS NOT NULL) AND t.channel_name IS NOT NULL)

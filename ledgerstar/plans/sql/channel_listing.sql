SELECT c.channel_id, c.channel_category_id, c.channel, cc.channel_category
FROM channel c JOIN channel_category cc ON c.channel_category_id = cc.channel_category_id
